WITH used AS (
    SELECT date_trunc('quarter', set_at)::DATE AS quarter_start, sides,
           (agent_id IS NOT NULL)::INT + (company_agent_id IS NOT NULL)::INT AS parties
    FROM negotiations WHERE valid = 1 AND set_at IS NOT NULL
)
SELECT quarter_start,
       CASE parties WHEN 2 THEN 'two_sided' WHEN 1 THEN 'one_sided' ELSE 'none' END AS sides_class,
       count(*) AS cases, count(*) - count(sides) AS flag_missing,
       count(*) FILTER (sides <> parties) AS flag_differs,
       count(*) / sum(count(*)) OVER (PARTITION BY quarter_start) AS share
FROM used
GROUP BY 1, 2
