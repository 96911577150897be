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
    SELECT book_id, block, coalesce(detail, title, '') AS label
    FROM lines WHERE row_no >= 4 AND block IS NOT NULL
),
books AS (
    SELECT book_id, count(DISTINCT block) AS blocks,
           count(*) FILTER (block = 'total' AND label <> 'headcount') AS rows_per_source
    FROM kpi_rows GROUP BY 1
)
SELECT *, expected = found AS ok FROM (
    SELECT book_id, 'block' AS check_kind, block AS name,
           if(block = 'total', count(*), max(rows_per_source)) AS expected, count(*) AS found
    FROM kpi_rows JOIN books USING (book_id) GROUP BY book_id, block
    UNION ALL
    SELECT book_id, 'label', label,
           count(*) FILTER (block = 'total') * if(label = 'headcount', 1, max(blocks)), count(*)
    FROM kpi_rows JOIN books USING (book_id) GROUP BY book_id, label
)
