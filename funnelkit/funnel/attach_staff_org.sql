WITH entries AS (
    SELECT * FROM staff QUALIFY row_number() OVER (PARTITION BY agent_id ORDER BY staff_row) = 1
)
SELECT outreach_id, o.agent_id, created_at, e.agent_id IS NOT NULL AS listed, short_name,
       coalesce(nullif(role, ''), 'unassigned') AS role,
       coalesce(nullif(team, ''), 'unassigned') AS team,
       coalesce(nullif(section, ''), 'unassigned') AS section
FROM outreach o LEFT JOIN entries e ON e.agent_id = o.agent_id
