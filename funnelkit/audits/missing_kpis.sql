WITH lines AS (
    SELECT book_id, row_no,
           max(nullif(formatted, '')) FILTER (col_no = 1) AS block,
           max(nullif(formatted, '')) FILTER (col_no = 2) AS title,
           max(nullif(formatted, '')) FILTER (col_no = 3) AS detail,
           max(formula) FILTER (col_no = 4) AS formula
    FROM sheet_cells WHERE sheet = 'scorecard'
    GROUP BY ALL
),
kpi_rows AS (
    SELECT book_id, row_no, block, coalesce(detail, '') AS detail, formula,
           coalesce(last_value(title IGNORE NULLS) OVER (PARTITION BY book_id ORDER BY row_no), '')
               AS heading
    FROM lines QUALIFY row_no >= 4 AND block IS NOT NULL
),
canonical AS (
    SELECT book_id, heading, detail, min(row_no) AS total_row
    FROM kpi_rows WHERE block = 'total' AND heading <> 'headcount'
    GROUP BY ALL
),
lacking AS (
    SELECT book_id, block, heading, detail, total_row
    FROM (SELECT DISTINCT book_id, block FROM kpi_rows WHERE block <> 'total')
    JOIN canonical USING (book_id)
    ANTI JOIN kpi_rows USING (book_id, block, heading, detail)
)
SELECT * FROM lacking
