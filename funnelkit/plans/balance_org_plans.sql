WITH members AS (
    SELECT agent_id, staff_row, coalesce(nullif(team, ''), 'unassigned') AS team,
           coalesce(nullif(section, ''), 'unassigned') AS section
    FROM staff QUALIFY row_number() OVER (PARTITION BY agent_id ORDER BY staff_row) = 1
),
homes AS (
    SELECT team AS owner, arg_min(section, staff_row) AS section
    FROM members WHERE team <> 'unassigned' GROUP BY team
),
plans AS (
    SELECT {'plan_year': plan_year, 'period_label': period_label, 'kpi': kpi} AS subject, owner_level,
           CASE owner_level WHEN 'person' THEN agent_id::VARCHAR WHEN 'company' THEN 'all'
                ELSE coalesce(nullif(unit, ''), 'unassigned') END AS owner,
           sum(plan_value)::BIGINT AS stated
    FROM kpi_plans
    WHERE plan_year IS NOT NULL AND period_label || kpi IS NOT NULL AND plan_value IS NOT NULL
    GROUP BY 1, 2, 3 HAVING owner IS NOT NULL
),
persons AS (
    SELECT subject, owner, stated, coalesce(team, 'unassigned') AS parent
    FROM plans LEFT JOIN members ON owner = agent_id::VARCHAR WHERE owner_level = 'person'
),
teams AS (
    SELECT subject, owner, stated, below, slack, coalesce(section, 'unassigned') AS parent,
           coalesce(below + (stated - below) * (slack / (1 + slack)), below, stated) AS estimate,
           if(stated IS NULL, slack, coalesce(slack / (1 + slack), 1)) AS freedom
    FROM (SELECT subject, parent AS owner, sum(stated)::DOUBLE AS below, count(*)::DOUBLE AS slack
          FROM persons GROUP BY 1, 2)
    FULL JOIN (FROM plans WHERE owner_level = 'team') USING (subject, owner)
    LEFT JOIN homes USING (owner)
),
sections AS (
    SELECT subject, owner, stated, below, slack,
           coalesce(below + (stated - below) * (slack / (1 + slack)), below, stated) AS estimate,
           if(stated IS NULL, slack, coalesce(slack / (1 + slack), 1)) AS freedom
    FROM (SELECT subject, parent AS owner, sum(estimate) AS below, sum(freedom) AS slack
          FROM teams GROUP BY 1, 2)
    FULL JOIN (FROM plans WHERE owner_level = 'section') USING (subject, owner)
),
company AS (
    SELECT subject, stated, below, slack,
           coalesce(below + (stated - below) * (slack / (1 + slack)), below, stated) AS balanced
    FROM (SELECT subject, sum(estimate) AS below, sum(freedom) AS slack FROM sections GROUP BY 1)
    FULL JOIN (FROM plans WHERE owner_level = 'company') USING (subject)
),
settled_sections AS (
    SELECT s.*, estimate + freedom * ((c.balanced - c.below) / c.slack) AS balanced
    FROM sections s JOIN company c USING (subject)
),
settled_teams AS (
    SELECT t.*, t.estimate + t.freedom * ((s.balanced - s.below) / s.slack) AS balanced
    FROM teams t JOIN settled_sections s ON s.subject = t.subject AND s.owner = t.parent
),
nodes AS (
    SELECT subject, 'company' AS owner_level, 'all' AS owner, stated, balanced FROM company
    UNION ALL SELECT subject, 'section', owner, stated, balanced FROM settled_sections
    UNION ALL SELECT subject, 'team', owner, stated, balanced FROM settled_teams
    UNION ALL SELECT p.subject, 'person', p.owner, p.stated, p.stated + (balanced - below) / slack
    FROM persons p JOIN settled_teams t ON t.subject = p.subject AND t.owner = p.parent
)
SELECT subject.*, owner_level, owner, stated, if(abs(balanced) < 1e-9, 0, balanced) AS balanced
FROM nodes
