WITH lists AS (
    SELECT write_id, book_id, sheet, col_no, unnest(cell_rows) AS list,
           row_no + generate_subscripts(cell_rows, 1) - 1 AS row_no
    FROM sheet_writes w WHERE action = 'overwrite' AND w.row_no >= 1 AND w.col_no >= 1
),
written AS (
    SELECT write_id, book_id, sheet, row_no, unnest(list) AS formatted,
           (col_no + generate_subscripts(list, 1) - 1)::INT AS col_no
    FROM lists
),
decided AS (
    SELECT * FROM (SELECT * FROM sheet_cells
                   UNION ALL BY NAME SELECT * FROM written WHERE formatted IS NOT NULL)
    QUALIFY row_number() OVER (
        PARTITION BY book_id, sheet, row_no, col_no ORDER BY write_id DESC NULLS LAST) = 1
)
SELECT * FROM decided WHERE write_id IS NULL OR formatted <> ''
