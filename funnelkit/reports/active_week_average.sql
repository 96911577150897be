WITH single_matchings AS (SELECT DISTINCT * FROM matchings),
single_outreach AS (SELECT DISTINCT * FROM outreach),
weeks AS (SELECT * FROM report_periods WHERE kind = 'week'),
activity AS (
    SELECT agent_id, 'own_interviews' AS kpi, held_at AS event_at FROM interviews WHERE kind = 1
    UNION ALL SELECT agent_id, 'own_matchings', requested_at FROM single_matchings
    WHERE ownership = '自' AND status_reason IS DISTINCT FROM '#反響承認#'
    UNION ALL SELECT agent_id, 'outreach', created_at FROM single_outreach
),
weekly AS (
    SELECT agent_id, period_id, kpi, count(*) AS n
    FROM activity JOIN weeks ON event_at::DATE BETWEEN start_date AND end_date
    GROUP BY ALL
)
SELECT agent_id, date_trunc('month', start_date)::DATE AS month_start, kpi,
       coalesce(sum(n), 0)::BIGINT AS total, count(n)::INT AS active_weeks, avg(n) AS average
FROM (SELECT DISTINCT agent_id FROM staff) CROSS JOIN weeks
CROSS JOIN (VALUES ('own_interviews'), ('own_matchings'), ('outreach')) kpis(kpi)
LEFT JOIN weekly USING (agent_id, period_id, kpi)
GROUP BY ALL
