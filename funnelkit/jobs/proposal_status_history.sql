WITH states AS (
    SELECT DISTINCT proposal_id, version, agent_id, judgement,
           nullif(client_status, '') AS client_status, loaded_at
    FROM proposals
),
changes AS (
    SELECT *, lag(version) OVER w IS NULL
           OR (agent_id IS DISTINCT FROM lag(agent_id) OVER w)
           OR (judgement IS DISTINCT FROM lag(judgement) OVER w)
           OR (client_status IS DISTINCT FROM lag(client_status) OVER w) AS is_start
    FROM states WINDOW w AS (PARTITION BY proposal_id ORDER BY version)
),
spells AS (
    SELECT proposal_id, spell, agent_id, judgement, client_status, min(version) AS from_version,
           count(*) AS versions, arg_min(loaded_at, version) AS loaded_at
    FROM (SELECT *, sum(is_start::INT) OVER (PARTITION BY proposal_id ORDER BY version) AS spell
          FROM changes)
    GROUP BY 1, 2, 3, 4, 5
)
SELECT proposal_id, from_version, lead(from_version) OVER w AS next_version, versions,
       agent_id, judgement, client_status, loaded_at, lead(from_version) OVER w IS NULL AS is_current
FROM spells WINDOW w AS (PARTITION BY proposal_id ORDER BY from_version)
