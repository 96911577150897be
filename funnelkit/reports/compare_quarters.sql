WITH counted AS (
    SELECT coalesce(nullif(source, ''), 'unknown') AS source, kpi,
           date_trunc('quarter', event_at)::DATE AS quarter_start, count(*) AS n
    FROM (SELECT source, 'booked' AS kpi, booked_at AS event_at FROM interviews
          UNION ALL SELECT source, 'cases', set_at FROM negotiations WHERE valid = 1
          UNION ALL SELECT source, 'deals', closed_at FROM deals)
    WHERE event_at IS NOT NULL
    GROUP BY 1, 2, 3
),
days AS (
    SELECT unnest(generate_series(DATE '2024-04-01', DATE '2026-09-30', INTERVAL 1 DAY))::DATE AS day
),
quarters AS (
    SELECT date_trunc('quarter', day)::DATE AS quarter_start, count(*) FILTER (is_open) AS open_days
    FROM (SELECT day, isodow(day) <= 5 AND NOT EXISTS (
        SELECT 1 FROM report_periods h
        WHERE h.kind = 'holiday' AND day BETWEEN h.start_date AND h.end_date) AS is_open FROM days)
    GROUP BY 1
),
dense AS (
    SELECT source, kpi, quarter_start, coalesce(n, 0) AS actual,
           coalesce(n, 0) / nullif(open_days, 0) AS per_day
    FROM (SELECT DISTINCT source FROM counted) CROSS JOIN quarters
    CROSS JOIN (VALUES ('booked'), ('cases'), ('deals')) kpis(kpi)
    LEFT JOIN counted USING (source, kpi, quarter_start)
)
SELECT now.*, a.per_day AS per_day_1, b.per_day AS per_day_2,
       now.per_day / nullif(a.per_day, 0) AS ratio_1, now.per_day / nullif(b.per_day, 0) AS ratio_2
FROM dense now JOIN dense a USING (source, kpi) JOIN dense b USING (source, kpi)
WHERE a.quarter_start = now.quarter_start - INTERVAL 3 MONTH
  AND b.quarter_start = now.quarter_start - INTERVAL 6 MONTH
