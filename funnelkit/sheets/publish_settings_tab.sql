WITH quarters AS (
    SELECT DISTINCT date_trunc('quarter', unnest([set_at, TIMESTAMP '2026-08-18'])) AS q
    FROM negotiations
),
days AS (SELECT q, unnest(range(q, q + INTERVAL 3 MONTH, INTERVAL 1 DAY))::DATE AS day FROM quarters),
flagged AS (
    SELECT *, isodow(day) <= 5 AND NOT EXISTS (
        SELECT 1 FROM report_periods h
        WHERE h.kind = 'holiday' AND day BETWEEN h.start_date AND h.end_date) AS is_open
    FROM days
),
ordinals AS (SELECT day, sum(is_open::INT) OVER (PARTITION BY q ORDER BY day) AS n FROM flagged),
lines AS (
    SELECT 1 AS row_no,
           ['setting_id', 'staff_class', 'source', 'interview_at', 'set_at', 'kind', 'sides', 'in_cut']
               AS texts,
           []::TIMESTAMP[] AS times
    UNION ALL
    SELECT 1 + row_number() OVER (ORDER BY set_at, setting_id),
           [setting_id::VARCHAR, staff_class, source, strftime(interview_at, '%Y/%m/%d %H:%M:%S'),
            strftime(set_at, '%Y/%m/%d %H:%M:%S'), kind::VARCHAR, sides::VARCHAR,
            if(n <= (SELECT n FROM ordinals WHERE day = DATE '2026-08-18'), '1', '0')],
           [NULL, NULL, NULL, interview_at, set_at]
    FROM negotiations LEFT JOIN ordinals ON day = set_at::DATE
    WHERE valid = 1 AND set_at IS NOT NULL
),
cells AS (
    SELECT row_no, unnest([1, 7, 8, 10, 11, 14, 15, 19]) AS col_no, unnest(texts) AS formatted,
           date_sub('second', TIMESTAMP '1899-12-30', unnest(times)) AS seconds
    FROM lines
)
SELECT row_no, col_no, formatted,
       (seconds // 86400) || rtrim(rtrim(
           '.' || lpad(((seconds % 86400 * 100000000 + 43200) // 86400)::VARCHAR, 8, '0'), '0'), '.')
           AS raw
FROM cells WHERE formatted <> ''
