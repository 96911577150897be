WITH records AS (
    SELECT set_at AS dated, staff_class, source, agent_id, candidate_id, company_id,
           true AS is_case, NULL AS points
    FROM negotiations WHERE valid = 1
    UNION ALL SELECT closed_at, staff_class, source, agent_id, NULL, NULL, false, points FROM deals
),
counted AS (
    SELECT date_trunc('quarter', dated)::DATE AS quarter_start,
           if(staff_class = '半常勤', 'part_time', 'regular') AS pool, is_total,
           if(is_total, 'all', coalesce(nullif(source, ''), 'unknown')) AS source,
           count(DISTINCT agent_id) AS agents, count(*) FILTER (is_case) AS cases,
           count(DISTINCT candidate_id) AS candidates, count(DISTINCT company_id) AS companies,
           count(*) FILTER (NOT is_case) AS deals, coalesce(sum(points), 0)::BIGINT AS points
    FROM records, (VALUES (true), (false)) levels(is_total)
    WHERE dated IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT *, deals / nullif(cases, 0) AS close_rate, points / nullif(agents, 0) AS points_per_agent,
       points / nullif(sum(points) OVER (PARTITION BY quarter_start, is_total, source), 0)
           AS points_share
FROM counted
