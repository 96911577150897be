WITH days AS (
    SELECT unnest(generate_series(DATE '2024-07-01', DATE '2026-12-31', INTERVAL 1 DAY))::DATE AS day
),
flagged AS (
    SELECT day, isodow(day) <= 5 AND NOT EXISTS (
        SELECT 1 FROM report_periods h
        WHERE h.kind = 'holiday' AND day BETWEEN h.start_date AND h.end_date) AS is_open
    FROM days
)
SELECT day, is_open AS is_business_day,
       (sum(is_open::INT) OVER (m ORDER BY day))::INT AS month_ordinal,
       (sum(is_open::INT) OVER (q ORDER BY day))::INT AS quarter_ordinal,
       (sum(is_open::INT) OVER m)::INT AS month_days,
       (sum(is_open::INT) OVER q)::INT AS quarter_days
FROM flagged
WINDOW m AS (PARTITION BY date_trunc('month', day)), q AS (PARTITION BY date_trunc('quarter', day))
