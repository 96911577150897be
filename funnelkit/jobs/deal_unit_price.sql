SELECT period_id, is_total, if(is_total, 'all', coalesce(nullif(d.source, ''), 'unknown')) AS source,
       count(*) AS deals,
       count(*) - count(d.points) AS unpriced_deals,
       coalesce(sum(d.points), 0)::BIGINT AS points,
       coalesce(sum(d.points), 0) / count(*) AS unit_price,
       avg(base_salary) AS avg_base_salary
FROM deals d
JOIN report_periods p
    ON p.kind IN ('month', 'quarter') AND closed_at::DATE BETWEEN start_date AND end_date,
    (VALUES (true), (false)) totals(is_total)
GROUP BY 1, 2, 3
