SELECT company_id, date_trunc('quarter', set_at)::DATE AS quarter_start,
       setting_id, set_at, source, company_agent_id,
       count(*) OVER company AS cases, count(DISTINCT candidate_id) OVER company AS candidates,
       set_at = min(set_at) OVER (PARTITION BY company_id) AS first_quarter
FROM negotiations
WHERE valid = 1 AND company_id IS NOT NULL AND set_at IS NOT NULL
WINDOW company AS (PARTITION BY company_id, date_trunc('quarter', set_at))
QUALIFY row_number() OVER (company ORDER BY set_at, setting_id) = 1
