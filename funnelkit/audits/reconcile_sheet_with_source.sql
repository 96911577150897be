WITH cells AS (SELECT * FROM sheet_cells WHERE starts_with(sheet, 'matching_')),
headers AS (
    SELECT book_id, sheet, formatted AS field, min(col_no) AS col_no
    FROM cells WHERE row_no = 1 GROUP BY ALL
),
fields AS (
    SELECT book_id, sheet, row_no,
           max(formatted) FILTER (field = 'matching_id') AS matching_id,
           max(formatted) FILTER (field = 'status_reason') AS status_reason,
           max(formatted) FILTER (field = 'ownership') AS ownership
    FROM cells LEFT JOIN headers USING (book_id, sheet, col_no)
    WHERE row_no >= 2
    GROUP BY ALL
),
pasted AS (
    SELECT * REPLACE (if(regexp_full_match(matching_id, '[0-9]{1,18}'),
                         try_cast(matching_id AS BIGINT), NULL) AS matching_id)
    FROM fields
)
SELECT book_id, sheet, row_no, p.matching_id,
       CASE WHEN p.matching_id IS NULL THEN 'bad_id' WHEN m.matching_id IS NULL THEN 'unknown_id'
            WHEN coalesce(p.ownership, '') <> coalesce(m.ownership, '') THEN 'ownership_differs'
            WHEN coalesce(p.status_reason, '') <> coalesce(m.status_reason, '') THEN 'reason_differs'
            ELSE 'same' END AS finding,
       p.matching_id IS NOT NULL
           AND row_number() OVER (PARTITION BY book_id, sheet, p.matching_id ORDER BY row_no) > 1
           AS doubled
FROM pasted p LEFT JOIN (SELECT DISTINCT * FROM matchings) m ON m.matching_id = p.matching_id
