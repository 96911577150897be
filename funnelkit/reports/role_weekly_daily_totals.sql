WITH single_matchings AS (SELECT DISTINCT * FROM matchings),
single_outreach AS (SELECT DISTINCT * FROM outreach),
entries AS (
    SELECT * FROM staff QUALIFY row_number() OVER (PARTITION BY agent_id ORDER BY staff_row) = 1
),
activity AS (
    SELECT agent_id, 'own_interviews' AS kpi, held_at::DATE AS day FROM interviews WHERE kind = 1
    UNION ALL SELECT agent_id, 'own_matchings', requested_at::DATE FROM single_matchings
    WHERE ownership = '自' AND status_reason IS DISTINCT FROM '#反響承認#'
    UNION ALL SELECT agent_id, 'own_settings', set_at::DATE FROM negotiations
    WHERE ownership = '自' AND coalesce(response_tag, '') = ''
    UNION ALL SELECT agent_id, 'outreach', created_at::DATE FROM single_outreach
),
placed AS (
    SELECT 'day' AS grain, day::VARCHAR AS period, agent_id, kpi FROM activity WHERE day IS NOT NULL
    UNION ALL
    SELECT 'week', period_id, agent_id, kpi
    FROM activity JOIN report_periods ON kind = 'week' AND day BETWEEN start_date AND end_date
)
SELECT grain, period, is_total,
       if(is_total, 'all', coalesce(nullif(e.role, ''), 'unassigned')) AS role,
       count(*) FILTER (kpi = 'own_interviews') AS own_interviews,
       count(*) FILTER (kpi = 'own_matchings') AS own_matchings,
       count(*) FILTER (kpi = 'own_settings') AS own_settings,
       count(*) FILTER (kpi = 'outreach') AS outreach
FROM placed LEFT JOIN entries e USING (agent_id), (VALUES (true), (false)) totals(is_total)
GROUP BY 1, 2, 3, 4
