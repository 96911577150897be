WITH cells AS (SELECT * FROM sheet_cells WHERE sheet IN ('weekly_person', 'weekly_team')),
lines AS (
    SELECT book_id, sheet, row_no, coalesce(max(formatted) FILTER (col_no = 3), '') AS label,
           if(max(formatted) FILTER (col_no = 2) <> '' AND label = '', row_no, NULL) AS opens
    FROM cells WHERE row_no > 2 GROUP BY 1, 2, 3
),
block_rows AS (
    SELECT *, max(opens) OVER (PARTITION BY book_id, sheet ORDER BY row_no) AS head,
           min(opens) OVER (PARTITION BY book_id, sheet ORDER BY row_no DESC) AS next_head
    FROM lines QUALIFY row_no > head AND label <> 'running total'
),
tokenized AS (
    SELECT *, if(label LIKE '%W', right(label, 2), label) AS kind,
           regexp_extract_all(replace(coalesce(formula, ''), '$', ''),
               '(?s)"[^"]*"?|(?:''[^'']*'')+![A-Za-z0-9:]*|[\pL\pN_]*![A-Za-z0-9:]*|[\pL\pN_]+\(?|.')
               AS tokens,
           [try_cast(regexp_extract(token, '^[A-Z]+([0-9]+)$', 1) AS BIGINT) FOR token IN tokens]
               AS named
    FROM cells JOIN block_rows USING (book_id, sheet, row_no)
    SEMI JOIN (FROM cells WHERE row_no = 2 AND formatted IN ('実', '予')) USING (book_id, sheet, col_no)
),
checked AS (
    SELECT *, replace(coalesce(array_to_string(
               [if(named[i] > 2,
                   rtrim(tokens[i], '0123456789') || '['
                       || if(named[i] = head, 'head', (named[i] - row_no)::VARCHAR) || ']',
                   tokens[i])
                FOR i IN range(1, len(tokens) + 1)], ''), ''), ' ', '') AS pattern,
           len([n FOR n IN named IF n > 2 AND (n < head OR n >= next_head)]) > 0 AS strays
    FROM tokenized
),
usual AS (
    SELECT book_id, sheet, col_no, kind, pattern AS expected FROM checked GROUP BY 1, 2, 3, 4, 5
    QUALIFY row_number() OVER (
        PARTITION BY book_id, sheet, col_no, kind ORDER BY count(*) DESC, min(row_no)) = 1
)
SELECT book_id, sheet, row_no, col_no,
       CASE WHEN contains(formula, '#REF!') THEN 'broken_reference'
            WHEN strays THEN 'other_block'
            WHEN pattern <> expected THEN 'differs'
       END AS finding,
       pattern, expected
FROM checked JOIN usual USING (book_id, sheet, col_no, kind)
WHERE finding IS NOT NULL
