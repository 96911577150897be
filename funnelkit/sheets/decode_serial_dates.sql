WITH serials AS (
    SELECT book_id, sheet, c.row_no, col_no, coalesce(c.raw, c.formatted) AS serial
    FROM sheet_cells c JOIN sheet_cells h USING (book_id, sheet, col_no)
    WHERE c.row_no > 1 AND h.row_no = 1 AND h.formatted IN ('request_date', 'day')
),
parts AS (
    SELECT *, try_cast(split_part(serial, '.', 1) AS INT) AS days,
           try_cast(rpad(split_part(serial, '.', 2), 30, '0') AS HUGEINT) AS fraction,
           ('1' || repeat('0', 30))::HUGEINT AS one
    FROM serials
)
SELECT book_id, sheet, row_no, col_no, serial,
       CASE WHEN regexp_full_match(serial, '\d{1,6}(\.\d+)?')
            THEN DATE '1899-12-30' + days + to_seconds(((fraction * 86400 + one // 2) // one)::BIGINT)
       END AS decoded_at
FROM parts
