WITH current_proposals AS (
    SELECT * FROM proposals
    QUALIFY row_number() OVER (PARTITION BY proposal_id ORDER BY version DESC) = 1
),
single_matchings AS (SELECT DISTINCT * FROM matchings),
activity AS (
    SELECT 1 AS stage, requested_at AS event_at, status_reason = '#反響承認#' AS marked, ownership
    FROM single_matchings
    UNION ALL SELECT 2, judged_at, response_id <> '', ownership FROM current_proposals
    WHERE judgement = 1
    UNION ALL SELECT 3, client_status_at, response_id <> '', ownership FROM current_proposals
    WHERE client_status <> ''
    UNION ALL SELECT 4, set_at, response_tag = '#反響承認#', ownership FROM negotiations
)
SELECT date_trunc('month', event_at)::DATE AS month_start,
       CASE WHEN marked THEN 'response' WHEN ownership = '自' THEN 'own'
            WHEN ownership = '他' THEN 'other' ELSE 'unknown' END AS route,
       count(*) FILTER (stage = 1) AS matchings, count(*) FILTER (stage = 2) AS approvals,
       count(*) FILTER (stage = 3) AS proposals, count(*) FILTER (stage = 4) AS settings,
       approvals / nullif(matchings, 0) AS approval_rate,
       proposals / nullif(approvals, 0) AS proposal_rate,
       settings / nullif(proposals, 0) AS setting_rate
FROM activity WHERE event_at IS NOT NULL
GROUP BY 1, 2
