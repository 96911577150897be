WITH current_proposals AS (
    SELECT * FROM proposals
    QUALIFY row_number() OVER (PARTITION BY proposal_id ORDER BY version DESC) = 1
),
single_matchings AS (SELECT DISTINCT * FROM matchings),
single_outreach AS (SELECT DISTINCT * FROM outreach),
weeks AS (SELECT * FROM report_periods WHERE kind = 'week'),
routes(ownership, prefix) AS (VALUES ('自', 'own_'), ('他', 'other_')),
activity AS (
    SELECT agent_id, 'own_interviews' AS kpi, held_at AS event_at FROM interviews WHERE kind = 1
    UNION ALL SELECT agent_id, 'outreach', created_at FROM single_outreach
    UNION ALL SELECT agent_id, prefix || 'matchings', requested_at
        FROM single_matchings JOIN routes USING (ownership)
        WHERE status_reason IS DISTINCT FROM '#反響承認#'
    UNION ALL SELECT agent_id, prefix || 'approvals', judged_at
        FROM current_proposals JOIN routes USING (ownership)
        WHERE judgement = 1 AND coalesce(response_id, '') = ''
    UNION ALL SELECT agent_id, prefix || 'proposals', client_status_at
        FROM current_proposals JOIN routes USING (ownership)
        WHERE client_status <> '' AND coalesce(response_id, '') = ''
    UNION ALL SELECT agent_id, prefix || 'settings', set_at
        FROM negotiations JOIN routes USING (ownership)
        WHERE prefix = 'other_' OR coalesce(response_tag, '') = ''
    UNION ALL SELECT agent_id, 'responses', judged_at FROM current_proposals
        WHERE judgement IS NOT NULL AND response_id <> ''
    UNION ALL SELECT agent_id, 'response_proposals', client_status_at FROM current_proposals
        WHERE client_status <> '' AND response_id <> ''
    UNION ALL SELECT agent_id, 'response_settings', set_at FROM negotiations
        WHERE response_tag = '#反響承認#'
),
entries AS (
    SELECT agent_id, period_id, kpi, 1 AS actual, 0 AS planned
    FROM activity JOIN weeks ON event_at::DATE BETWEEN start_date AND end_date
    UNION ALL
    SELECT agent_id, period_id, kpi, 0, coalesce(plan_value, 0)
    FROM kpi_plans JOIN weeks ON period_label = label AND plan_year = year(start_date)
    WHERE owner_level = 'person'
),
counts(kpi) AS (
    SELECT unnest(['own_interviews', 'outreach', 'responses', 'response_proposals', 'response_settings'])
    UNION ALL SELECT prefix || unnest(['matchings', 'approvals', 'proposals', 'settings']) FROM routes
),
figures(figure, numerator, divisor) AS (
    SELECT kpi, kpi, NULL FROM counts
    UNION ALL VALUES ('rate_matching_approval', 'own_approvals', 'own_matchings'),
                     ('rate_approval_proposal', 'own_proposals', 'own_approvals'),
                     ('rate_proposal_setting', 'own_settings', 'own_proposals'),
                     ('rate_interview_setting', 'own_settings', 'own_interviews')
),
listed AS (SELECT * FROM staff QUALIFY row_number() OVER (PARTITION BY agent_id ORDER BY staff_row) = 1),
grouped AS (
    SELECT period_id, is_total, if(is_total, 'all', coalesce(nullif(role, ''), 'unassigned')) AS role,
           kpi, actual, planned
    FROM entries JOIN counts USING (kpi) LEFT JOIN listed USING (agent_id),
         (VALUES (true), (false)) levels(is_total)
),
summed AS (
    SELECT period_id, is_total, role, figure,
           sum(if(kpi = numerator, actual, 0))
               / if(divisor IS NULL, 1, nullif(sum(if(kpi = divisor, actual, 0)), 0)) AS done,
           sum(if(kpi = numerator, planned, 0))
               / if(divisor IS NULL, 1, nullif(sum(if(kpi = divisor, planned, 0)), 0)) AS wanted
    FROM grouped, figures GROUP BY period_id, is_total, role, figure, divisor
)
SELECT period_id, is_total, role, figure AS kpi, done AS actual, wanted AS planned,
       CASE WHEN wanted > 0 THEN done / wanted END AS attainment
FROM summed
