WITH RECURSIVE letters(col_no, rest, name) AS (
    SELECT DISTINCT col_no, col_no, '' FROM sheet_cells
    UNION ALL
    SELECT col_no, (rest - 1) // 26, chr(65 + (rest - 1) % 26) || name FROM letters WHERE rest > 0
)
SELECT book_id, sheet, count(*) AS formulas,
       count(*) FILTER (contains(formula, '"<="&')) AS inclusive,
       count(*) FILTER (contains(formula, '"<"&(end+1)')) AS half_open,
       first(name || row_no ORDER BY row_no, col_no) FILTER (contains(formula, '"<="&')) AS first_cell
FROM sheet_cells JOIN letters USING (col_no)
WHERE formula IS NOT NULL AND rest <= 0
GROUP BY 1, 2
