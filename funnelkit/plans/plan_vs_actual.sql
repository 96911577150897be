WITH actuals AS (
    SELECT agent_id, year(start_date)::INT AS plan_year, label AS period_label, count(*) AS n
    FROM (SELECT DISTINCT * FROM matchings)
    JOIN report_periods ON kind = 'week' AND requested_at::DATE BETWEEN start_date AND end_date
    WHERE ownership = '自' AND status_reason IS DISTINCT FROM '#反響承認#'
    GROUP BY ALL
),
plans AS (
    SELECT agent_id, plan_year, period_label, coalesce(sum(plan_value), 0)::BIGINT AS target
    FROM kpi_plans WHERE owner_level = 'person' AND kpi = 'own_matchings'
    GROUP BY ALL
)
SELECT agent_id, plan_year, period_label, coalesce(n, 0) AS actual, coalesce(target, 0) AS planned,
       actual - planned AS gap, if(planned > 0, actual / planned, NULL) AS attainment,
       CASE WHEN n IS NULL THEN 'plan_only' WHEN target IS NULL THEN 'actual_only'
            ELSE 'both' END AS status
FROM actuals FULL JOIN plans USING (agent_id, plan_year, period_label)
WHERE agent_id IS NOT NULL AND plan_year IS NOT NULL AND period_label IS NOT NULL
