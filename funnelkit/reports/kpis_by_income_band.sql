WITH single_matchings AS (SELECT DISTINCT * FROM matchings),
incomes AS (
    SELECT candidate_id, arg_max(annual_income, interview_id) AS income
    FROM interviews WHERE annual_income > 0 GROUP BY 1
),
activity AS (
    SELECT 1 AS stage, candidate_id, held_at AS event_at, 0 AS earned
    FROM interviews WHERE kind IS DISTINCT FROM 0
    UNION ALL SELECT 2, candidate_id, requested_at, 0 FROM single_matchings
    UNION ALL SELECT 3, candidate_id, set_at, 0 FROM negotiations WHERE valid = 1
    UNION ALL SELECT 4, candidate_id, closed_at, coalesce(points, 0) FROM deals
)
SELECT date_trunc('quarter', event_at)::DATE AS quarter_start,
       (CASE WHEN income IS NULL THEN -1 WHEN income < 6000000 THEN 0 WHEN income >= 20000000 THEN 8
             ELSE income // 2000000 - 2 END)::INT AS band,
       count(*) FILTER (stage = 1) AS interviews, count(*) FILTER (stage = 2) AS matchings,
       count(*) FILTER (stage = 3) AS settings, count(*) FILTER (stage = 4) AS deals,
       sum(earned)::BIGINT AS points, deals / nullif(settings, 0) AS close_rate
FROM activity LEFT JOIN incomes USING (candidate_id)
WHERE event_at IS NOT NULL
GROUP BY 1, 2
