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
numbers AS (
    SELECT r.*, col_no, try_cast(coalesce(raw, formatted) AS BIGINT) AS n
    FROM kpi_rows r JOIN sheet_cells USING (book_id, row_no)
    WHERE sheet = 'scorecard' AND col_no >= 4
      AND regexp_full_match(coalesce(raw, formatted), '[0-9]{1,12}')
)
SELECT book_id, t.row_no, col_no, heading, detail, t.n AS total,
       coalesce(sum(s.n), 0)::BIGINT AS source_sum, count(s.n) AS source_rows, t.n - source_sum AS gap
FROM numbers t
LEFT JOIN (SELECT * FROM numbers WHERE block <> 'total') s USING (book_id, col_no, heading, detail)
WHERE t.block = 'total' AND contains(t.formula, 'countifs(')
GROUP BY 1, 2, 3, 4, 5, 6
