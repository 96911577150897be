WITH shown AS (
    SELECT book_id, row_no, col_no,
           unnest(['FORMATTED_VALUE', 'UNFORMATTED_VALUE', 'FORMULA']) AS render_mode,
           unnest([formatted, coalesce(raw, formatted), coalesce(formula, raw, formatted)]) AS text
    FROM sheet_cells WHERE sheet = 'scorecard' AND col_no BETWEEN 1 AND 4
)
SELECT book_id, row_no, render_mode,
       max(text) FILTER (col_no = 1) AS col_a, max(text) FILTER (col_no = 2) AS col_b,
       max(text) FILTER (col_no = 3) AS col_c, max(text) FILTER (col_no = 4) AS col_d
FROM shown
GROUP BY ALL
