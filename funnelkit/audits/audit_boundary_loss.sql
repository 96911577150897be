WITH current_proposals AS (
    SELECT * FROM proposals
    QUALIFY row_number() OVER (PARTITION BY proposal_id ORDER BY version DESC) = 1
),
times(time_column, record_id, agent_id, event_at) AS (
    SELECT 'interviews.held_at', interview_id, agent_id, held_at FROM interviews
    UNION SELECT 'matchings.requested_at', matching_id, agent_id, requested_at FROM matchings
    UNION SELECT 'proposals.judged_at', proposal_id, agent_id, judged_at FROM current_proposals
    UNION SELECT 'proposals.client_status_at', proposal_id, agent_id, client_status_at
    FROM current_proposals
    UNION SELECT 'negotiations.set_at', setting_id, agent_id, set_at FROM negotiations
    UNION SELECT 'outreach.created_at', outreach_id, agent_id, created_at FROM outreach
)
SELECT time_column, record_id, period_id, agent_id, event_at
FROM times JOIN report_periods ON kind = 'week' AND event_at::DATE = end_date
WHERE event_at::TIME > TIME '00:00:00'
