WITH parts AS (
    SELECT deal_id, place, role,
           [interviewer_id, matcher_id, agent_id, sourcer_id][place] AS agent_id,
           points::HUGEINT * (coalesce(contract_factor, 1) * 10000)::HUGEINT // 10000 AS pool,
           if(cross_division, across, inside) AS share
    FROM deals,
         (VALUES (1, 'interviewer', 30, 20), (2, 'matcher', 30, 40), (3, 'promoter', 25, 25),
                 (4, 'sourcer', 15, 15)) roles(place, role, inside, across)
    WHERE points IS NOT NULL
),
floored AS (SELECT *, abs(pool) * share // 100 AS whole, abs(pool) * share % 100 AS dropped FROM parts)
SELECT deal_id, role, agent_id, pool::BIGINT AS pool,
       (sign(pool) * (whole + (row_number() OVER (deal ORDER BY dropped DESC, place)
                               <= abs(pool) - sum(whole) OVER deal)::INT))::BIGINT AS credit
FROM floored WINDOW deal AS (PARTITION BY deal_id)
