WITH counted AS (
    SELECT coalesce(nullif(source, ''), 'unknown') AS source, kpi,
           date_trunc('quarter', event_at)::DATE AS quarter_start, count(*) AS n
    FROM (SELECT source, 'booked' AS kpi, booked_at AS event_at FROM interviews
          UNION ALL SELECT source, 'cases', set_at FROM negotiations WHERE valid = 1)
    WHERE event_at IS NOT NULL
    GROUP BY 1, 2, 3
),
quarters AS (
    SELECT unnest(generate_series(DATE '2025-01-01', DATE '2026-07-01', INTERVAL 3 MONTH))::DATE AS q
),
pairs AS (
    SELECT source, q AS quarter_start,
           sum(if(kpi = 'booked' AND c.quarter_start = q, n, 0))::BIGINT AS booked,
           sum(if(kpi = 'cases' AND c.quarter_start = q, n, 0))::BIGINT AS cases,
           sum(if(kpi = 'booked' AND c.quarter_start = q - INTERVAL 3 MONTH, n, 0))::BIGINT
               AS booked_before,
           sum(if(kpi = 'cases' AND c.quarter_start = q - INTERVAL 3 MONTH, n, 0))::BIGINT
               AS cases_before
    FROM counted c CROSS JOIN quarters
    GROUP BY 1, 2
)
SELECT *, (booked - booked_before) * cases_before / nullif(booked_before, 0) AS volume_effect,
       (cases * booked_before - booked * cases_before) / nullif(booked_before, 0) AS yield_effect
FROM pairs
