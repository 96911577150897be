WITH current_proposals AS (
    SELECT * FROM proposals
    QUALIFY row_number() OVER (PARTITION BY proposal_id ORDER BY version DESC) = 1
),
single_matchings AS (SELECT DISTINCT * FROM matchings),
activity AS (
    SELECT agent_id, requested_at AS event_at, true AS is_matching FROM single_matchings
    WHERE ownership = '自' AND status_reason IS DISTINCT FROM '#反響承認#'
    UNION ALL SELECT agent_id, judged_at, false FROM current_proposals
    WHERE ownership = '自' AND judgement = 1 AND coalesce(response_id, '') = ''
)
SELECT agent_id, date_trunc('month', start_date)::DATE AS month_start, is_subtotal,
       if(is_subtotal, 'month', p.period_id) AS period_id,
       count(*) FILTER (is_matching) AS matchings,
       count(*) FILTER (NOT is_matching) AS approvals,
       approvals / nullif(matchings, 0) AS approval_rate
FROM activity
JOIN report_periods p ON kind = 'week' AND event_at::DATE BETWEEN start_date AND end_date,
    (VALUES (true), (false)) totals(is_subtotal)
WHERE agent_id IS NOT NULL
GROUP BY 1, 2, 3, 4
