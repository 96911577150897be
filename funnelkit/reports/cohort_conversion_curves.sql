WITH held AS (
    SELECT *, lead(held_at) OVER (PARTITION BY candidate_id ORDER BY held_at, interview_id) AS next_at
    FROM interviews
    WHERE held_at < DATE '2026-10-01' AND kind IS DISTINCT FROM 0 AND candidate_id IS NOT NULL
),
outcomes AS (
    SELECT 'setting' AS outcome, candidate_id, set_at AS happened_at FROM negotiations WHERE valid = 1
    UNION ALL SELECT 'deal', candidate_id, closed_at FROM deals
),
followed AS (
    SELECT *, (SELECT min(happened_at) FROM outcomes o
               WHERE o.outcome = kinds.outcome AND o.candidate_id = h.candidate_id
                 AND happened_at >= held_at AND happened_at < coalesce(next_at, DATE '2026-10-01')
              ) AS converted_at
    FROM held h, (VALUES ('setting'), ('deal')) kinds(outcome)
),
endings AS (
    SELECT date_trunc('quarter', held_at)::DATE AS cohort_start,
           coalesce(nullif(source, ''), 'unknown') AS source, outcome,
           (coalesce(converted_at, next_at, DATE '2026-09-30')::DATE - held_at::DATE)::INT AS day,
           count(converted_at) AS converted, count(*) - count(converted_at) AS censored
    FROM followed GROUP BY 1, 2, 3, 4
),
risk_sets AS (
    SELECT * EXCLUDE (converted, censored),
           (sum(converted + censored)
               OVER (PARTITION BY cohort_start, source, outcome ORDER BY day DESC))::BIGINT AS at_risk,
           converted, censored
    FROM endings
)
SELECT *, 1 - product(1 - converted / at_risk)
              OVER (PARTITION BY cohort_start, source, outcome ORDER BY day) AS conversion_rate
FROM risk_sets
