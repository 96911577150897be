WITH last_held AS (
    SELECT candidate_id, held_at AS last_held_at, agent_id, source,
           (held_at::DATE + INTERVAL 6 MONTH)::DATE AS due_on
    FROM interviews
    WHERE candidate_id IS NOT NULL AND held_at::DATE <= DATE '2026-08-18' AND kind IS DISTINCT FROM 0
    QUALIFY row_number() OVER (PARTITION BY candidate_id ORDER BY held_at DESC, interview_id DESC) = 1
)
SELECT *,
       (SELECT count(DISTINCT matching_id) FROM matchings m WHERE m.candidate_id = l.candidate_id
            AND requested_at > last_held_at AND requested_at::DATE <= DATE '2026-08-18')
           AS matchings_since,
       (SELECT count(DISTINCT outreach_id) FROM outreach o WHERE o.candidate_id = l.candidate_id
            AND created_at > last_held_at AND created_at::DATE <= DATE '2026-08-18')
           AS outreach_since
FROM last_held l
WHERE due_on <= DATE '2026-08-18'
  AND NOT EXISTS (SELECT 1 FROM deals d
                  WHERE d.candidate_id = l.candidate_id AND closed_at::DATE <= DATE '2026-08-18')
