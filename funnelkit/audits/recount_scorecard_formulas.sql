WITH lines AS (
    SELECT book_id, row_no,
           max(nullif(formatted, '')) FILTER (col_no = 1) AS block,
           max(nullif(formatted, '')) FILTER (col_no = 2) AS title,
           max(nullif(formatted, '')) FILTER (col_no = 3) AS detail,
           max(formula) FILTER (col_no = 4) AS formula
    FROM sheet_cells WHERE sheet = 'scorecard'
    GROUP BY ALL
),
kpi_rows AS (
    SELECT book_id, row_no, block, coalesce(detail, '') AS detail, formula,
           coalesce(last_value(title IGNORE NULLS) OVER (PARTITION BY book_id ORDER BY row_no), '')
               AS heading
    FROM lines QUALIFY row_no >= 4 AND block IS NOT NULL
),
cases AS (SELECT * FROM negotiations WHERE valid = 1),
records(tab, dated, fields, times) AS (
    SELECT 'interviews', booked_at,
           MAP {'A': interview_id::VARCHAR, 'D': source}, MAP {'E': booked_at}
    FROM interviews
    UNION ALL
    SELECT 'interviews', held_at,
           MAP {'A': interview_id::VARCHAR, 'D': source, 'N': kind::VARCHAR}, MAP {'F': held_at}
    FROM interviews WHERE kind IS DISTINCT FROM 0
    UNION ALL
    SELECT 'settings', set_at,
           MAP {'A': setting_id::VARCHAR, 'G': staff_class, 'H': source, 'N': kind::VARCHAR,
                'O': sides::VARCHAR},
           MAP {'J': interview_at, 'K': set_at}
    FROM cases
    UNION ALL
    SELECT 'people', set_at,
           MAP {'A': candidate_id::VARCHAR, 'B': source, 'N': kind::VARCHAR, 'O': sides::VARCHAR},
           MAP {'C': set_at, 'J': interview_at}
    FROM cases WHERE candidate_id IS NOT NULL QUALIFY row_number() OVER (
        PARTITION BY candidate_id, date_trunc('quarter', set_at) ORDER BY set_at, setting_id) = 1
    UNION ALL
    SELECT 'companies', set_at, MAP {'A': company_id::VARCHAR, 'B': source}, MAP {'C': set_at}
    FROM cases WHERE company_id IS NOT NULL QUALIFY row_number() OVER (
        PARTITION BY company_id, date_trunc('quarter', set_at) ORDER BY set_at, setting_id) = 1
    UNION ALL
    SELECT 'deals', closed_at,
           MAP {'A': deal_id::VARCHAR, 'G': staff_class, 'L': base_salary::VARCHAR, 'M': source,
                'N': kind::VARCHAR, 'O': sides::VARCHAR},
           MAP {'I': closed_at}
    FROM deals
),
layouts(tab, letters) AS (VALUES
    ('interviews', 'ADEFNS'), ('settings', 'AGHJKNOS'), ('people', 'ABCJNOS'), ('companies', 'ABCS'),
    ('deals', 'AGILMNOS')
),
quarters AS (
    SELECT DISTINCT date_trunc('quarter', unnest([dated, TIMESTAMP '2026-08-18'])) AS q FROM records
),
days AS (SELECT q, unnest(range(q, q + INTERVAL 3 MONTH, INTERVAL 1 DAY))::DATE AS day FROM quarters),
flagged AS (
    SELECT *, isodow(day) <= 5 AND NOT EXISTS (
        SELECT 1 FROM report_periods h
        WHERE h.kind = 'holiday' AND day BETWEEN h.start_date AND h.end_date) AS is_open
    FROM days
),
ordinals AS (SELECT day, sum(is_open::INT) OVER (PARTITION BY q ORDER BY day) AS n FROM flagged),
numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS record_no, tab, fields, times,
           if(n <= (SELECT n FROM ordinals WHERE day = DATE '2026-08-18'), '1', '0') AS in_cut
    FROM records JOIN ordinals ON day = dated::DATE
),
known AS (SELECT tab, unnest(string_split(letters, '')) AS letter FROM layouts),
contents AS (
    SELECT record_no, tab, letter, date_trunc('second', times[letter]) AS moment,
           coalesce(if(letter = 'S', in_cut, fields[letter]),
                    strftime(times[letter], '%Y/%m/%d %H:%M:%S'), '') AS text
    FROM numbered JOIN known USING (tab)
),
cells AS (SELECT * FROM sheet_cells WHERE sheet = 'scorecard'),
periods AS (
    SELECT book_id, col_no,
           max(try_strptime(formatted, '%Y/%m/%d')) FILTER (row_no = 1) AS opens,
           max(try_strptime(formatted, '%Y/%m/%d')) FILTER (row_no = 2) AS closes
    FROM cells WHERE col_no >= 4 AND regexp_full_match(formatted, '[1-9]\d{3}/\d\d/\d\d')
    GROUP BY ALL HAVING opens IS NOT NULL AND closes IS NOT NULL
),
counting AS (
    SELECT *, regexp_replace(formula, '("[^"]*")|[$ ]', '\1', 'g') AS bare,
           '([a-z]+)!([A-Z]+):([A-Z]+),(">="&start|"<"&\(end\+1\)|"<="&end|"(?:<>[^"]*)?"|[A-Z]*\d+)'
               AS pattern
    FROM kpi_rows WHERE contains(formula, 'countifs(')
),
pairs AS (
    SELECT book_id, row_no, unnest(regexp_extract_all(body, pattern, 1)) AS tab,
           unnest(regexp_extract_all(body, pattern, 2)) AS letter,
           unnest(regexp_extract_all(body, pattern, 3)) AS other_letter,
           unnest(regexp_extract_all(body, pattern, 4)) AS test
    FROM (SELECT *, bare[strpos(bare, 'countifs('):] AS body FROM counting)
    WHERE regexp_full_match(bare, '=map\([^,()"]+,[^,()"]+,lambda\(start,end,countifs\('
                                  || pattern || '(,' || pattern || ')*\)\)\)')
),
criteria AS (
    SELECT p.*, count(*) OVER own AS n_criteria,
           CASE WHEN test[1] = '"' THEN test[4:-2] WHEN test[1] <= '9' THEN test
                ELSE coalesce(c.formatted, '') END AS operand
    FROM pairs p LEFT JOIN known k ON k.tab = p.tab AND k.letter = p.letter
    LEFT JOIN cells c ON c.book_id = p.book_id
        AND c.row_no = try_cast(regexp_extract(test, '^[A-Z]+(\d+)$', 1) AS BIGINT)
        AND c.col_no = list_sum([(ascii(l) - 64) * 26 ** (i - 1)
                                 for l, i in string_split(reverse(regexp_extract(test, '^[A-Z]*')), '')])
    WINDOW own AS (PARTITION BY p.book_id, p.row_no)
    QUALIFY bool_and(k.tab IS NOT NULL AND p.letter = other_letter) OVER own
        AND min(p.tab) OVER own = max(p.tab) OVER own
),
met AS (
    SELECT book_id, row_no, col_no, record_no
    FROM criteria JOIN periods USING (book_id) JOIN contents USING (tab, letter)
    WHERE CASE WHEN test = '">="&start' THEN moment >= opens
               WHEN test = '"<"&(end+1)' THEN moment < closes + INTERVAL 1 DAY
               WHEN test = '"<="&end' THEN moment <= closes
               WHEN test LIKE '"<>%' THEN text <> operand
               ELSE text = operand END
    GROUP BY book_id, row_no, col_no, record_no HAVING count(*) = max(n_criteria)
),
counts AS (SELECT book_id, row_no, col_no, count(*) AS n FROM met GROUP BY ALL),
supported AS (SELECT DISTINCT book_id, row_no, 0 AS nothing FROM criteria)
SELECT book_id, row_no, col_no, block, heading, detail,
       CASE WHEN regexp_full_match(coalesce(raw, formatted), '[0-9]{1,12}')
            THEN try_cast(coalesce(raw, formatted) AS BIGINT) END AS shown,
       coalesce(n, supported.nothing) AS recounted, shown - recounted AS gap
FROM counting JOIN periods USING (book_id) LEFT JOIN cells USING (book_id, row_no, col_no)
LEFT JOIN supported USING (book_id, row_no) LEFT JOIN counts USING (book_id, row_no, col_no)
