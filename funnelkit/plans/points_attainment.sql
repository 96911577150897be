WITH entries AS (
    SELECT owner_level, agent_id, (year(closed_at) + (month(closed_at) >= 10)::INT)::INT AS fiscal_year,
           unnest([(quarter(closed_at) % 4 + 1) || 'Q', 'FY']) AS period_label,
           points AS earned, NULL::BIGINT AS plan_value
    FROM deals, (VALUES ('company'), ('person')) levels(owner_level)
    UNION ALL
    SELECT owner_level, agent_id, plan_year, period_label, NULL, plan_value FROM kpi_plans
    WHERE kpi = 'points' AND period_label IN ('1Q', '2Q', '3Q', '4Q', 'FY')
)
SELECT owner_level, if(owner_level = 'person', e.agent_id, NULL) AS agent_id, fiscal_year,
       period_label, coalesce(sum(earned), 0)::BIGINT AS points, sum(plan_value)::BIGINT AS planned,
       if(planned > 0, points / planned, NULL) AS attainment
FROM entries e
WHERE fiscal_year IS NOT NULL
  AND (owner_level = 'company' OR owner_level = 'person' AND e.agent_id IS NOT NULL)
GROUP BY 1, 2, 3, 4
