SELECT book_id, sheet, row_no, col_no,
       regexp_replace(formula, '"<="&end\b', '"<"&(end+1)', 'g') AS new_formula,
       len(regexp_extract_all(formula, '"<="&end\b'))::INT AS replaced,
       (len(string_split(new_formula, '"<="')) - 1)::INT AS remaining
FROM sheet_cells
WHERE contains(formula, '"<="')
