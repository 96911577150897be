WITH held AS (SELECT * FROM interviews WHERE held_at IS NOT NULL AND kind IS DISTINCT FROM 0),
outcomes AS (
    SELECT false AS is_deal, setting_id AS id, candidate_id, set_at AS happened_at, 0 AS points
    FROM negotiations WHERE valid = 1
    UNION ALL SELECT true, deal_id, candidate_id, closed_at, points FROM deals
),
traced AS (
    SELECT interview_id, is_deal, points
    FROM outcomes o JOIN held h ON h.candidate_id = o.candidate_id AND held_at <= happened_at
    QUALIFY row_number() OVER (PARTITION BY is_deal, id ORDER BY held_at DESC, interview_id DESC) = 1
),
cohorts AS (
    SELECT date_trunc('quarter', held_at)::DATE AS cohort_start,
           coalesce(nullif(source, ''), 'unknown') AS source,
           count(DISTINCT interview_id) AS interviews,
           count(*) FILTER (NOT is_deal) AS settings,
           count(*) FILTER (is_deal) AS deals,
           coalesce(sum(points), 0)::BIGINT AS points,
           count(DISTINCT interview_id) FILTER (NOT is_deal) AS interviews_set,
           count(DISTINCT interview_id) FILTER (is_deal) AS interviews_closed
    FROM held LEFT JOIN traced USING (interview_id)
    GROUP BY 1, 2
)
SELECT *, interviews_set / interviews AS setting_rate, interviews_closed / interviews AS close_rate
FROM cohorts
