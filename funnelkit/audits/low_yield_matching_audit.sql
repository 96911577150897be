WITH current_proposals AS (
    SELECT * FROM proposals
    QUALIFY row_number() OVER (PARTITION BY proposal_id ORDER BY version DESC) = 1
),
single_matchings AS (SELECT DISTINCT * FROM matchings),
per_agent AS (
    SELECT agent_id, date_trunc('quarter', requested_at)::DATE AS quarter_start, count(*) AS matchings,
           count(*) FILTER (matching_id IN (
               SELECT matching_id FROM current_proposals WHERE client_status <> '')) AS proposed,
           count(*) FILTER (matching_id IN (
               SELECT matching_id FROM negotiations WHERE valid = 1)) AS reached_setting
    FROM single_matchings WHERE agent_id IS NOT NULL AND requested_at IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, reached_setting / matchings AS setting_yield,
       sum(reached_setting) OVER q / sum(matchings) OVER q AS quarter_yield,
       matchings >= 20
           AND 2 * reached_setting * sum(matchings) OVER q < matchings * sum(reached_setting) OVER q
           AS flagged
FROM per_agent WINDOW q AS (PARTITION BY quarter_start)
