SELECT period_id, is_total, if(is_total, 'all', coalesce(nullif(n.grade, ''), 'unknown')) AS grade,
       count(setting_id) AS cases, count(*) FILTER (sides = 2) AS two_sided,
       count(DISTINCT candidate_id) AS candidates, count(DISTINCT company_id) AS companies,
       two_sided / nullif(cases, 0) AS two_sided_share,
       cases / nullif(candidates, 0) AS cases_per_candidate
FROM report_periods p
LEFT JOIN negotiations n ON valid = 1 AND set_at::DATE BETWEEN start_date AND end_date,
    (VALUES (true), (false)) totals(is_total)
WHERE p.kind <> 'holiday' AND (is_total OR setting_id IS NOT NULL)
GROUP BY 1, 2, 3
