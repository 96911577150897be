WITH texts AS (
    SELECT book_id, sheet, c.row_no, col_no, c.formatted AS original, trim(c.formatted, ' ') AS text
    FROM sheet_cells c JOIN sheet_cells h USING (book_id, sheet, col_no)
    WHERE starts_with(sheet, 'matching_') AND c.row_no > 1
      AND h.row_no = 1 AND h.formatted = 'request_date'
),
numbers AS (
    SELECT *,
           if(regexp_full_match(text, '[1-9]\d{3}((/\d\d?/|-\d\d?-)\d\d?([ T]\d\d?:\d\d(:\d\d)?)?'
                                      || '|年\d\d?月\d\d?日)'),
              try_cast(regexp_extract_all(text, '\d+') AS BIGINT[]) || [0, 0, 0], NULL) AS n
    FROM texts
),
parsed AS (
    SELECT *, if(n[4] < 24 AND n[5] < 60 AND n[6] < 60,
                 try(make_timestamp(n[1], n[2], n[3], n[4], n[5], n[6])), NULL) AS parsed_at
    FROM numbers
)
SELECT book_id, sheet, row_no, col_no, original, parsed_at,
       CASE WHEN parsed_at IS NOT NULL THEN 'parsed' WHEN text = '' THEN 'blank'
            ELSE 'invalid' END AS status
FROM parsed
