WITH cases AS (SELECT * FROM negotiations WHERE valid = 1),
records(sheet, dated, id, turn, texts) AS (
    SELECT 'interviews', booked_at, interview_id, 1,
           [source, strftime(booked_at, '%Y/%m/%d %H:%M:%S'), NULL, NULL]
    FROM interviews
    UNION ALL
    SELECT 'interviews', held_at, interview_id, 2,
           [source, NULL, strftime(held_at, '%Y/%m/%d %H:%M:%S'), kind::VARCHAR]
    FROM interviews WHERE kind IS DISTINCT FROM 0
    UNION ALL
    SELECT 'people', set_at, candidate_id, 1,
           [source, strftime(set_at, '%Y/%m/%d %H:%M:%S'),
            strftime(interview_at, '%Y/%m/%d %H:%M:%S'), kind::VARCHAR, sides::VARCHAR]
    FROM cases QUALIFY row_number() OVER (
        PARTITION BY candidate_id, date_trunc('quarter', set_at) ORDER BY set_at, setting_id) = 1
    UNION ALL
    SELECT 'companies', set_at, company_id, 1, [source, strftime(set_at, '%Y/%m/%d %H:%M:%S')]
    FROM cases QUALIFY row_number() OVER (
        PARTITION BY company_id, date_trunc('quarter', set_at) ORDER BY set_at, setting_id) = 1
    UNION ALL
    SELECT 'deals', closed_at, deal_id, 1,
           [staff_class, strftime(closed_at, '%Y/%m/%d %H:%M:%S'), base_salary::VARCHAR, source,
            kind::VARCHAR, sides::VARCHAR]
    FROM deals
),
layouts(sheet, col_nos, titles) AS (VALUES
    ('interviews', [1, 4, 5, 6, 14, 19],
     ['interview_id', 'source', 'booked_at', 'held_at', 'kind', 'in_cut']),
    ('people', [1, 2, 3, 10, 14, 15, 19],
     ['candidate_id', 'source', 'set_at', 'interview_at', 'kind', 'sides', 'in_cut']),
    ('companies', [1, 2, 3, 19], ['company_id', 'source', 'set_at', 'in_cut']),
    ('deals', [1, 7, 9, 12, 13, 14, 15, 19],
     ['deal_id', 'staff_class', 'closed_at', 'base_salary', 'source', 'kind', 'sides', 'in_cut'])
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
lines AS (
    SELECT sheet, 1 AS row_no, titles AS texts FROM layouts
    UNION ALL
    SELECT sheet, 1 + row_number() OVER (PARTITION BY sheet ORDER BY dated, id, turn),
           [id::VARCHAR] || texts
               || [if(n <= (SELECT n FROM ordinals WHERE day = DATE '2026-08-18'), '1', '0')]
    FROM records JOIN ordinals ON day = dated::DATE WHERE id IS NOT NULL
),
cells AS (
    SELECT sheet, row_no, unnest(col_nos) AS col_no, unnest(texts) AS formatted
    FROM lines JOIN layouts USING (sheet)
)
SELECT * FROM cells WHERE formatted <> ''
