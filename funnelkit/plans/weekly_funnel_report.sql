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
actuals AS (
    SELECT agent_id, period_id, kpi, date_trunc('month', start_date)::DATE AS month_start,
           count(*) AS actual
    FROM activity JOIN weeks ON event_at::DATE BETWEEN start_date AND end_date
    GROUP BY ALL
),
entries AS (
    SELECT * FROM staff QUALIFY row_number() OVER (PARTITION BY agent_id ORDER BY staff_row) = 1
),
figures AS (
    SELECT agent_id, period_id, kpi, actual, 0 AS planned FROM actuals
    UNION ALL
    SELECT agent_id, period_id, kpi, 0, plan_value
    FROM kpi_plans JOIN weeks ON period_label = label AND plan_year = year(start_date)
    WHERE owner_level = 'person'
),
wide AS (
    SELECT e.agent_id, w.period_id, e.short_name, w.label,
           sum(if(kpi = 'own_interviews', coalesce(actual, 0), 0))::BIGINT AS own_interviews,
           sum(if(kpi = 'own_interviews', coalesce(planned, 0), 0))::BIGINT AS own_interviews_plan,
           sum(if(kpi = 'own_matchings', coalesce(actual, 0), 0))::BIGINT AS own_matchings,
           sum(if(kpi = 'own_matchings', coalesce(planned, 0), 0))::BIGINT AS own_matchings_plan,
           sum(if(kpi = 'own_approvals', coalesce(actual, 0), 0))::BIGINT AS own_approvals,
           sum(if(kpi = 'own_approvals', coalesce(planned, 0), 0))::BIGINT AS own_approvals_plan,
           sum(if(kpi = 'own_proposals', coalesce(actual, 0), 0))::BIGINT AS own_proposals,
           sum(if(kpi = 'own_proposals', coalesce(planned, 0), 0))::BIGINT AS own_proposals_plan,
           sum(if(kpi = 'own_settings', coalesce(actual, 0), 0))::BIGINT AS own_settings,
           sum(if(kpi = 'own_settings', coalesce(planned, 0), 0))::BIGINT AS own_settings_plan,
           sum(if(kpi = 'outreach', coalesce(actual, 0), 0))::BIGINT AS outreach,
           sum(if(kpi = 'outreach', coalesce(planned, 0), 0))::BIGINT AS outreach_plan,
           sum(if(kpi = 'responses', coalesce(actual, 0), 0))::BIGINT AS responses,
           sum(if(kpi = 'responses', coalesce(planned, 0), 0))::BIGINT AS responses_plan,
           sum(if(kpi = 'response_proposals', coalesce(actual, 0), 0))::BIGINT AS response_proposals,
           sum(if(kpi = 'response_proposals', coalesce(planned, 0), 0))::BIGINT AS response_proposals_plan,
           sum(if(kpi = 'response_settings', coalesce(actual, 0), 0))::BIGINT AS response_settings,
           sum(if(kpi = 'response_settings', coalesce(planned, 0), 0))::BIGINT AS response_settings_plan,
           sum(if(kpi = 'other_matchings', coalesce(actual, 0), 0))::BIGINT AS other_matchings,
           sum(if(kpi = 'other_matchings', coalesce(planned, 0), 0))::BIGINT AS other_matchings_plan,
           sum(if(kpi = 'other_approvals', coalesce(actual, 0), 0))::BIGINT AS other_approvals,
           sum(if(kpi = 'other_approvals', coalesce(planned, 0), 0))::BIGINT AS other_approvals_plan,
           sum(if(kpi = 'other_proposals', coalesce(actual, 0), 0))::BIGINT AS other_proposals,
           sum(if(kpi = 'other_proposals', coalesce(planned, 0), 0))::BIGINT AS other_proposals_plan,
           sum(if(kpi = 'other_settings', coalesce(actual, 0), 0))::BIGINT AS other_settings,
           sum(if(kpi = 'other_settings', coalesce(planned, 0), 0))::BIGINT AS other_settings_plan
    FROM entries e CROSS JOIN weeks w
    LEFT JOIN figures f ON f.agent_id = e.agent_id AND f.period_id = w.period_id
    GROUP BY ALL
)
SELECT agent_id, period_id, short_name, label,
       own_interviews, own_interviews_plan,
       own_matchings, own_matchings_plan,
       own_approvals, own_approvals_plan,
       own_proposals, own_proposals_plan,
       own_settings, own_settings_plan,
       own_approvals / nullif(own_matchings, 0) AS rate_matching_approval,
       own_approvals_plan / nullif(own_matchings_plan, 0) AS rate_matching_approval_plan,
       own_proposals / nullif(own_approvals, 0) AS rate_approval_proposal,
       own_proposals_plan / nullif(own_approvals_plan, 0) AS rate_approval_proposal_plan,
       own_settings / nullif(own_proposals, 0) AS rate_proposal_setting,
       own_settings_plan / nullif(own_proposals_plan, 0) AS rate_proposal_setting_plan,
       own_settings / nullif(own_interviews, 0) AS rate_interview_setting,
       own_settings_plan / nullif(own_interviews_plan, 0) AS rate_interview_setting_plan,
       outreach, outreach_plan,
       responses, responses_plan,
       response_proposals, response_proposals_plan,
       response_settings, response_settings_plan,
       other_matchings, other_matchings_plan,
       other_approvals, other_approvals_plan,
       other_proposals, other_proposals_plan,
       other_settings, other_settings_plan
FROM wide
