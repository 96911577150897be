WITH entries AS (
    SELECT * FROM staff QUALIFY row_number() OVER (PARTITION BY agent_id ORDER BY staff_row) = 1
),
activity AS (
    SELECT 'interview' AS what, agent_id, held_at AS event_at, 0 AS points
    FROM interviews WHERE kind IS DISTINCT FROM 0
    UNION ALL SELECT 'setting', agent_id, set_at, 0 FROM negotiations WHERE valid = 1
    UNION ALL SELECT 'company', company_agent_id, set_at, 0 FROM negotiations WHERE valid = 1
    UNION ALL SELECT 'deal', agent_id, closed_at, points FROM deals
),
figures AS (
    SELECT e.agent_id, period_id, short_name, role, team,
           count(*) FILTER (what = 'interview') AS interviews,
           count(*) FILTER (what = 'setting') AS settings,
           count(*) FILTER (what = 'company') AS company_settings,
           count(*) FILTER (what = 'deal') AS deals,
           coalesce(sum(points), 0)::BIGINT AS points
    FROM entries e JOIN report_periods p ON p.kind = 'quarter'
    LEFT JOIN activity a
        ON a.agent_id = e.agent_id AND event_at::DATE BETWEEN start_date AND end_date
    GROUP BY ALL
)
SELECT *, deals / nullif(settings, 0) AS close_rate,
       points / nullif(settings, 0) AS points_per_setting
FROM figures
