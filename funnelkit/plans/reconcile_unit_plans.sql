WITH entries AS (
    SELECT * FROM staff QUALIFY row_number() OVER (PARTITION BY agent_id ORDER BY staff_row) = 1
),
stated AS (
    SELECT owner_level, unit, plan_year, period_label, kpi,
           coalesce(sum(plan_value), 0)::BIGINT AS unit_plan
    FROM kpi_plans
    WHERE owner_level IN ('team', 'section') AND unit <> ''
      AND plan_year IS NOT NULL AND period_label IS NOT NULL AND kpi IS NOT NULL
    GROUP BY ALL
),
members AS (
    SELECT unnest(['team', 'section']) AS owner_level, unnest([team, section]) AS unit,
           plan_year, period_label, kpi, agent_id, plan_value
    FROM kpi_plans p JOIN entries USING (agent_id) WHERE p.owner_level = 'person'
)
SELECT stated.*, coalesce(sum(plan_value), 0)::BIGINT AS member_plan,
       count(DISTINCT agent_id) AS members_planned, unit_plan - member_plan AS gap
FROM stated LEFT JOIN members USING (owner_level, unit, plan_year, period_label, kpi)
GROUP BY 1, 2, 3, 4, 5, 6
