WITH single_matchings AS (SELECT DISTINCT * FROM matchings),
single_outreach AS (SELECT DISTINCT * FROM outreach)
SELECT matching_id, count(outreach_id) OVER response AS touches, outreach_id,
       o.agent_id AS sender_id, (requested_at::DATE - created_at::DATE)::INT AS days_to_response
FROM single_matchings m
LEFT JOIN single_outreach o
    ON o.candidate_id = m.candidate_id AND o.company_id = m.company_id AND created_at <= requested_at
WHERE status_reason = '#反響承認#'
WINDOW response AS (PARTITION BY matching_id)
QUALIFY row_number() OVER (response ORDER BY created_at DESC, outreach_id DESC) = 1
