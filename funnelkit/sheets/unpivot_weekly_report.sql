WITH cells AS (
    SELECT * FROM sheet_cells WHERE sheet IN ('weekly_person', 'weekly_team') AND formatted <> ''
),
value_columns AS (
    SELECT book_id, sheet, col_no, if(formatted = '実', 'actual', 'plan') AS measure,
           (SELECT arg_max(t.formatted, t.col_no) FROM cells t WHERE t.book_id = c.book_id
                AND t.sheet = c.sheet AND t.row_no = 1 AND t.col_no <= c.col_no) AS kpi
    FROM cells c WHERE row_no = 2 AND formatted IN ('実', '予')
),
heads AS (
    SELECT * FROM cells ANTI JOIN (SELECT * FROM cells WHERE col_no = 3) USING (book_id, sheet, row_no)
    WHERE col_no = 2 AND row_no > 2
),
week_rows AS (
    SELECT book_id, sheet, row_no, formatted AS week_label,
           (SELECT arg_max(h.formatted, h.row_no) FROM heads h WHERE h.book_id = c.book_id
                AND h.sheet = c.sheet AND h.row_no < c.row_no) AS owner
    FROM cells c WHERE row_no > 2 AND col_no = 3 AND ends_with(formatted, 'W')
)
SELECT book_id, sheet, row_no, col_no, owner, week_label, kpi, measure,
       CASE WHEN regexp_full_match(coalesce(raw, formatted), '-?\d+(\.\d+)?')
            THEN coalesce(raw, formatted)::DOUBLE END AS amount
FROM cells
JOIN value_columns USING (book_id, sheet, col_no)
JOIN week_rows USING (book_id, sheet, row_no)
