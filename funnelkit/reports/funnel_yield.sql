WITH current_proposals AS (
    SELECT * FROM proposals
    QUALIFY row_number() OVER (PARTITION BY proposal_id ORDER BY version DESC) = 1
),
single_matchings AS (SELECT DISTINCT * FROM matchings),
entries AS (
    SELECT * FROM staff QUALIFY row_number() OVER (PARTITION BY agent_id ORDER BY staff_row) = 1
),
activity AS (
    SELECT 1 AS stage_no, agent_id, held_at AS event_at FROM interviews WHERE kind IS DISTINCT FROM 0
    UNION ALL SELECT 2, agent_id, requested_at FROM single_matchings
    UNION ALL SELECT 3, agent_id, client_status_at FROM current_proposals WHERE client_status <> ''
    UNION ALL SELECT 4, agent_id, set_at FROM negotiations WHERE valid = 1
    UNION ALL SELECT 5, agent_id, closed_at FROM deals
),
counted AS (
    SELECT date_trunc('quarter', event_at)::DATE AS quarter_start,
           coalesce(nullif(section, ''), 'unassigned') AS section, stage_no, event_at
    FROM activity LEFT JOIN entries USING (agent_id) WHERE event_at IS NOT NULL
),
volumes AS (
    SELECT quarter_start, section, stage_no, stage, count(event_at) AS volume
    FROM (SELECT DISTINCT quarter_start, section FROM counted)
    CROSS JOIN (VALUES (1, 'interview'), (2, 'matching'), (3, 'proposal'), (4, 'setting'),
                       (5, 'deal')) stages(stage_no, stage)
    LEFT JOIN counted USING (quarter_start, section, stage_no)
    GROUP BY ALL
)
SELECT *, volume / nullif(lag(volume) OVER w, 0) AS step_yield,
       volume / nullif(first_value(volume) OVER w, 0) AS overall_yield
FROM volumes WINDOW w AS (PARTITION BY quarter_start, section ORDER BY stage_no)
