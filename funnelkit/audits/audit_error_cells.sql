SELECT book_id, sheet, formatted AS error, count(*) AS cells, count(formula) AS formula_cells,
       min(row_no) AS first_row, first(col_no ORDER BY row_no, col_no) AS first_col
FROM sheet_cells
WHERE formatted IN ('#REF!', '#N/A', '#DIV/0!', '#VALUE!', '#NAME?', '#NUM!', '#NULL!', '#ERROR!')
GROUP BY 1, 2, 3
