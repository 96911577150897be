WITH cells AS (SELECT * FROM sheet_cells WHERE starts_with(sheet, 'matching_') AND col_no BETWEEN 1 AND 6),
headers AS (
    SELECT book_id, sheet, formatted AS field, min(col_no) AS col_no
    FROM cells WHERE row_no = 1 GROUP BY ALL
),
fields AS (
    SELECT book_id, sheet, row_no,
           max(nullif(formatted, '')) FILTER (field = 'matching_id') AS matching_id,
           max(nullif(formatted, '')) FILTER (field = 'request_date') AS request_date,
           max(nullif(formatted, '')) FILTER (field = 'status_reason') AS status_reason,
           max(nullif(formatted, '')) FILTER (field = 'ownership') AS ownership,
           max(nullif(formatted, '')) FILTER (field = 'agent') AS agent,
           max(nullif(formatted, '')) FILTER (field = 'memo') AS memo
    FROM cells LEFT JOIN headers USING (book_id, sheet, col_no)
    WHERE row_no >= 2
    GROUP BY ALL
)
SELECT * FROM fields
