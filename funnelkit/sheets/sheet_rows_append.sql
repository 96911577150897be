WITH lists AS (
    SELECT write_id, book_id, sheet, unnest(cell_rows) AS list,
           generate_subscripts(cell_rows, 1) AS place
    FROM sheet_writes WHERE action = 'append'
),
heights AS (SELECT book_id, sheet, max(row_no) AS height FROM sheet_cells GROUP BY ALL),
numbered AS (
    SELECT *, coalesce(height, 0)
           + row_number() OVER (PARTITION BY book_id, sheet ORDER BY write_id, place) AS row_no
    FROM lists LEFT JOIN heights USING (book_id, sheet)
)
SELECT * FROM (
    SELECT book_id, sheet, row_no, generate_subscripts(list, 1)::INT AS col_no,
           unnest(list) AS formatted, write_id
    FROM numbered)
WHERE formatted <> ''
