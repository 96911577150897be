WITH quarters AS (
    SELECT DISTINCT date_trunc('quarter', unnest([booked_at, held_at, TIMESTAMP '2026-08-18'])) AS q
    FROM interviews
),
days AS (SELECT q, unnest(range(q, q + INTERVAL 3 MONTH, INTERVAL 1 DAY))::DATE AS day FROM quarters),
flagged AS (
    SELECT *, isodow(day) <= 5 AND NOT EXISTS (
        SELECT 1 FROM report_periods h
        WHERE h.kind = 'holiday' AND day BETWEEN h.start_date AND h.end_date) AS is_open
    FROM days
),
ordinals AS (
    SELECT day, (sum(is_open::INT) OVER (PARTITION BY q ORDER BY day))::INT AS n FROM flagged
)
SELECT interview_id, b.n AS booked_ordinal, coalesce(b.n <= cut.n, false) AS booked_in_cut,
       h.n AS held_ordinal, coalesce(h.n <= cut.n, false) AS held_in_cut
FROM interviews
JOIN ordinals cut ON cut.day = DATE '2026-08-18'
LEFT JOIN ordinals b ON b.day = booked_at::DATE
LEFT JOIN ordinals h ON h.day = held_at::DATE
