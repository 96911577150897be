WITH paired AS (
    SELECT interview_id, kind, lag(interview_id) OVER w AS previous_id,
           (held_at::DATE - lag(held_at::DATE) OVER w)::INT AS gap_days,
           coalesce(held_at::DATE >= lag(held_at::DATE) OVER w + INTERVAL 6 MONTH, false) AS long_gap,
           coalesce(agent_id <> lag(agent_id) OVER w, false) AS other_agent
    FROM interviews
    WHERE candidate_id IS NOT NULL AND held_at IS NOT NULL AND kind IS DISTINCT FROM 0
    WINDOW w AS (PARTITION BY candidate_id ORDER BY held_at, interview_id)
)
SELECT * EXCLUDE (kind), long_gap OR other_agent AS is_renegotiation,
       (long_gap OR other_agent) = (kind IS NOT DISTINCT FROM 2) AS flag_agrees
FROM paired
