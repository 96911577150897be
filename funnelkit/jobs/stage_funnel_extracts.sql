WITH input_rows AS (
    SELECT 'interviews' AS table_name, booked_at AS event_at, agent_id, 1 AS copy_no, false AS is_old
    FROM interviews
    UNION ALL SELECT 'negotiations', set_at, agent_id, 1, false FROM negotiations
    UNION ALL SELECT 'deals', closed_at, agent_id, 1, false FROM deals
    UNION ALL SELECT 'matchings', requested_at, agent_id, row_number() OVER (PARTITION BY m), false
    FROM matchings m
    UNION ALL SELECT 'outreach', created_at, agent_id, row_number() OVER (PARTITION BY o), false
    FROM outreach o
    UNION ALL SELECT 'proposals', judged_at, agent_id, row_number() OVER (PARTITION BY p),
                     version < max(version) OVER (PARTITION BY proposal_id)
    FROM proposals p
)
SELECT table_name,
       CASE WHEN copy_no > 1 THEN 'repeat' WHEN is_old THEN 'superseded'
            WHEN event_at IS NULL THEN 'undated'
            WHEN agent_id IS NOT NULL AND agent_id NOT IN (SELECT agent_id FROM staff)
                THEN 'unknown_agent'
            ELSE 'clean' END AS outcome,
       coalesce(strftime(event_at, '%Y-%m'), 'none') AS event_month,
       count(*) AS row_count
FROM input_rows
GROUP BY 1, 2, 3
