WITH lines AS (
    SELECT book_id, sheet, row_no,
           max(nullif(formatted, '')) FILTER (col_no = 1) AS c1,
           max(nullif(formatted, '')) FILTER (col_no = 2) AS c2,
           max(nullif(formatted, '')) FILTER (col_no = 3) AS c3,
           max(nullif(formatted, '')) FILTER (col_no = 4) AS c4,
           max(nullif(formatted, '')) FILTER (col_no = 5) AS c5,
           max(nullif(formatted, '')) FILTER (col_no = 6) AS c6
    FROM sheet_cells WHERE starts_with(sheet, 'matching_') AND col_no BETWEEN 1 AND 6
    GROUP BY ALL
),
headers AS (
    SELECT book_id, concat(c1, '|', c2, '|', c3, '|', c4, '|', c5, '|', c6) AS header
    FROM (SELECT book_id, max(sheet) AS sheet, 1 AS row_no FROM lines GROUP BY book_id)
    LEFT JOIN lines USING (book_id, sheet, row_no)
)
SELECT book_id, row_number() OVER (PARTITION BY book_id ORDER BY sheet, row_no) AS position,
       sheet, row_no, header, c1, c2, c3, c4, c5, c6
FROM lines JOIN headers USING (book_id)
WHERE row_no >= 2
