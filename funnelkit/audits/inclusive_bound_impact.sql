WITH RECURSIVE nodes AS (
    SELECT * FROM sheet_cells
    WHERE formula IS NOT NULL
),
words AS (
    SELECT book_id, sheet, row_no, col_no, unnest(regexp_extract_all(
        regexp_replace(replace(formula, '$', ''), '"[^"]*"?|''[^'']*''', ' ', 'g'),
        '[\pL\pN_!:]+\(?')) AS word
    FROM nodes
),
corners AS (
    SELECT *, regexp_extract_all(word, '[0-9]+')::BIGINT[] AS row_nos,
           [list_sum([(ascii(name[i]) - 64) * 26 ** (len(name) - i) FOR i IN range(1, len(name) + 1)])
            FOR name IN regexp_extract_all(word, '[A-Z]+')] AS col_nos
    FROM words WHERE regexp_full_match(word, '[A-Z]+[0-9]{1,18}(:[A-Z]+[0-9]{1,18})?')
),
edges AS (
    SELECT DISTINCT book_id, sheet, c.row_no, c.col_no, n.row_no AS on_row, n.col_no AS on_col
    FROM corners c JOIN nodes n USING (book_id, sheet)
    WHERE n.row_no BETWEEN list_min(row_nos) AND list_max(row_nos)
      AND n.col_no BETWEEN list_min(col_nos) AND list_max(col_nos)
      AND (n.row_no <> c.row_no OR n.col_no <> c.col_no)
),
paths(book_id, sheet, row_no, col_no, origin_row, origin_col, hops)
USING KEY (book_id, sheet, row_no, col_no, origin_row, origin_col) AS (
    SELECT book_id, sheet, row_no, col_no, row_no, col_no, 0
    FROM nodes WHERE contains(formula, '"<="&')
    UNION ALL
    SELECT * FROM (
        SELECT DISTINCT e.book_id, e.sheet, e.row_no, e.col_no, origin_row, origin_col, hops + 1
        FROM paths p JOIN edges e
            ON e.book_id = p.book_id AND e.sheet = p.sheet AND on_row = p.row_no AND on_col = p.col_no)
    ANTI JOIN recurring.paths USING (book_id, sheet, row_no, col_no, origin_row, origin_col)
)
SELECT book_id, sheet, row_no, col_no, min(hops) AS hops, count(*) AS faulty_cells
FROM paths
GROUP BY 1, 2, 3, 4
