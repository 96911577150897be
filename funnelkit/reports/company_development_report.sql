WITH used AS (
    SELECT setting_id, company_id, date_trunc('quarter', set_at)::DATE AS quarter_start,
           first_value(coalesce(nullif(lead_source, ''), 'unknown')) OVER company AS lead_source,
           row_number() OVER company = 1 AS is_first
    FROM negotiations WHERE valid = 1 AND company_id IS NOT NULL AND set_at IS NOT NULL
    WINDOW company AS (PARTITION BY company_id ORDER BY set_at, setting_id)
)
SELECT quarter_start, lead_source, count(DISTINCT setting_id) AS cases,
       count(DISTINCT used.company_id) AS companies,
       count(DISTINCT used.company_id) FILTER (is_first) AS new_companies,
       count(deal_id) AS deals, coalesce(sum(d.points), 0)::BIGINT AS points,
       coalesce(sum(d.points), 0) / companies AS points_per_company
FROM used LEFT JOIN deals d USING (setting_id)
GROUP BY 1, 2
