WITH parts AS (
    SELECT deal_id, closed_at, place, role,
           [interviewer_id, matcher_id, agent_id, sourcer_id][place] AS agent_id,
           points::HUGEINT * (coalesce(contract_factor, 1) * 10000)::HUGEINT // 10000 AS pool,
           if(cross_division, across, inside) AS share
    FROM deals,
         (VALUES (1, 'interviewer', 30, 20), (2, 'matcher', 30, 40), (3, 'promoter', 25, 25),
                 (4, 'sourcer', 15, 15)) roles(place, role, inside, across)
    WHERE points IS NOT NULL AND closed_at IS NOT NULL
),
floored AS (SELECT *, abs(pool) * share // 100 AS whole, abs(pool) * share % 100 AS dropped FROM parts),
credits AS (
    SELECT agent_id, closed_at, role,
           sign(pool) * (whole + (row_number() OVER (deal ORDER BY dropped DESC, place)
                                  <= abs(pool) - sum(whole) OVER deal)::INT) AS earned
    FROM floored WINDOW deal AS (PARTITION BY deal_id)
)
SELECT agent_id, date_trunc('quarter', closed_at)::DATE AS quarter_start,
       sum(if(role = 'interviewer', earned, 0))::BIGINT AS as_interviewer,
       sum(if(role = 'matcher', earned, 0))::BIGINT AS as_matcher,
       sum(if(role = 'promoter', earned, 0))::BIGINT AS as_promoter,
       sum(if(role = 'sourcer', earned, 0))::BIGINT AS as_sourcer,
       sum(earned)::BIGINT AS credit
FROM credits
GROUP BY 1, 2
