WITH held AS (SELECT * FROM interviews WHERE held_at IS NOT NULL AND kind IS DISTINCT FROM 0),
last_held AS (
    SELECT * FROM held
    QUALIFY row_number() OVER (PARTITION BY candidate_id ORDER BY held_at DESC, interview_id DESC) = 1
),
figures AS (
    SELECT c.id AS candidate_id,
           (SELECT min(booked_at) FROM interviews WHERE candidate_id = c.id) AS first_booked_at,
           l.held_at AS last_held_at,
           l.agent_id AS last_agent_id,
           (SELECT count(*) FROM held WHERE candidate_id = c.id) AS interviews,
           (SELECT count(DISTINCT matching_id) FROM matchings WHERE candidate_id = c.id) AS matchings,
           (SELECT count(*) FROM negotiations WHERE candidate_id = c.id AND valid = 1) AS settings,
           (SELECT count(*) FROM deals WHERE candidate_id = c.id) AS deals,
           (SELECT coalesce(sum(points), 0)::BIGINT FROM deals WHERE candidate_id = c.id) AS points
    FROM (SELECT DISTINCT candidate_id AS id FROM interviews
          WHERE source = 'ads' AND candidate_id IS NOT NULL) c
    LEFT JOIN last_held l ON l.candidate_id = c.id
)
SELECT *,
       CASE WHEN deals > 0 THEN 'deal' WHEN settings > 0 THEN 'setting'
            WHEN matchings > 0 THEN 'matching' WHEN interviews > 0 THEN 'interview'
            ELSE 'booked' END AS furthest_stage
FROM figures
