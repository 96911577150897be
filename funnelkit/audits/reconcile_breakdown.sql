WITH records AS (
    SELECT 'cases' AS kpi, set_at::DATE AS day, source,
           staff_class IS NOT DISTINCT FROM '半常勤' AS is_part_time, false AS has_no_side
    FROM negotiations WHERE valid = 1
    UNION ALL
    SELECT 'deals', closed_at::DATE, source, staff_class IS NOT DISTINCT FROM '半常勤',
           sides IS NOT DISTINCT FROM 0
    FROM deals
)
SELECT period_id, q.kpi, count(day) FILTER (NOT is_part_time AND NOT has_no_side) AS total,
       count(day) FILTER (source IN ('partner', 'in_house', 'ads', 'hr_referral', 'directory', 'other'))
           AS source_sum,
       total - source_sum AS gap, count(day) - source_sum AS unlisted_source,
       count(day) FILTER (is_part_time) AS part_time,
       count(day) FILTER (has_no_side AND NOT is_part_time) AS zero_sides
FROM (SELECT *, unnest(['cases', 'deals']) AS kpi FROM report_periods WHERE kind = 'quarter') q
LEFT JOIN records r ON r.kpi = q.kpi AND day BETWEEN start_date AND end_date
GROUP BY 1, 2
