WITH body AS (
    SELECT book_id, sheet, col_no, coalesce(raw, formatted) AS text,
           regexp_full_match(text, '\d+(\.\d+)?') AS is_serial
    FROM sheet_cells WHERE row_no > 1 AND text <> ''
)
SELECT book_id, sheet, col_no, formatted AS header, count(text) AS cells,
       count(*) FILTER (is_serial) AS serials,
       count(*) FILTER (is_serial AND trim(split_part(text, '.', 2), '0') <> '') AS with_time,
       cells - serials AS other_values
FROM sheet_cells LEFT JOIN body USING (book_id, sheet, col_no)
WHERE row_no = 1 AND formatted IN ('request_date', 'day')
GROUP BY 1, 2, 3, 4
