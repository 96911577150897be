WITH current_proposals AS (
    SELECT * FROM proposals
    QUALIFY row_number() OVER (PARTITION BY proposal_id ORDER BY version DESC) = 1
)
SELECT * FROM (
    SELECT DISTINCT 'own_matchings' AS kpi, matching_id AS record_id, agent_id,
           requested_at AS event_at
    FROM matchings WHERE ownership = '自' AND status_reason IS DISTINCT FROM '#反響承認#'
    UNION ALL
    SELECT 'own_proposals', proposal_id, agent_id, client_status_at FROM current_proposals
    WHERE ownership = '自' AND coalesce(response_id, '') = '' AND client_status <> ''
)
WHERE event_at::DATE BETWEEN DATE '2026-07-01' AND DATE '2026-07-31'
