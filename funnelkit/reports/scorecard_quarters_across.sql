WITH entries AS (
    SELECT * FROM staff QUALIFY row_number() OVER (PARTITION BY agent_id ORDER BY staff_row) = 1
),
activity AS (
    SELECT 'booked' AS kpi, agent_id, booked_at AS event_at FROM interviews
    UNION ALL SELECT 'held', agent_id, held_at FROM interviews WHERE kind IS DISTINCT FROM 0
    UNION ALL SELECT 'cases', agent_id, set_at FROM negotiations WHERE valid = 1
    UNION ALL SELECT 'deals', agent_id, closed_at FROM deals
),
counted AS (
    SELECT is_total, if(is_total, 'all', coalesce(nullif(section, ''), 'unassigned')) AS section,
           kpi, date_trunc('quarter', event_at)::DATE AS quarter_start
    FROM activity LEFT JOIN entries USING (agent_id), (VALUES (true), (false)) totals(is_total)
    WHERE event_at::DATE BETWEEN DATE '2024-10-01' AND DATE '2026-09-30'
)
SELECT row_number() OVER (ORDER BY is_total DESC, section, line) AS position, is_total, section, kpi,
       count(*) FILTER (quarter_start = DATE '2024-10-01') AS q28_1,
       count(*) FILTER (quarter_start = DATE '2025-01-01') AS q28_2,
       count(*) FILTER (quarter_start = DATE '2025-04-01') AS q28_3,
       count(*) FILTER (quarter_start = DATE '2025-07-01') AS q28_4,
       count(*) FILTER (quarter_start = DATE '2025-10-01') AS q29_1,
       count(*) FILTER (quarter_start = DATE '2026-01-01') AS q29_2,
       count(*) FILTER (quarter_start = DATE '2026-04-01') AS q29_3,
       count(*) FILTER (quarter_start = DATE '2026-07-01') AS q29_4
FROM (SELECT is_total, section FROM counted UNION SELECT true, 'all')
CROSS JOIN (VALUES (1, 'booked'), (2, 'held'), (3, 'cases'), (4, 'deals')) lines(line, kpi)
LEFT JOIN counted USING (is_total, section, kpi)
GROUP BY is_total, section, line, kpi
