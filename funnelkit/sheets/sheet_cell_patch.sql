WITH winners AS (
    SELECT book_id, sheet, row_no, col_no, max(write_id) AS write_id, count(*) AS patches,
           nullif(arg_max(cell_rows[1][1], write_id), '') AS new_value
    FROM sheet_writes
    WHERE action = 'patch' AND row_no >= 1 AND col_no >= 1 AND cell_rows[1][1] IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT book_id, sheet, row_no, col_no, write_id, patches, formatted AS old_value, new_value,
       formula IS NOT NULL AS had_formula,
       CASE WHEN formatted IS NOT DISTINCT FROM new_value THEN 'unchanged'
            WHEN new_value IS NULL THEN 'cleared' WHEN formatted IS NULL THEN 'inserted'
            ELSE 'updated' END AS outcome
FROM winners LEFT JOIN sheet_cells USING (book_id, sheet, row_no, col_no)
