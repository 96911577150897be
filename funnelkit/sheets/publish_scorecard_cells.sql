WITH quarters AS (
    SELECT *, 3 + row_number() OVER (ORDER BY start_date, period_id) AS col_no
    FROM report_periods WHERE kind = 'quarter'
),
lines AS (
    SELECT 4 + 5 * b + k AS row_no,
           ['total', 'partner', 'in_house', 'ads', 'hr_referral', 'directory', 'other'][b + 1] AS block,
           ['booked', 'cases', 'setting_rate', 'deals', 'close_rate'][k + 1] AS kpi
    FROM range(7) blocks(b), range(5) kpis(k)
),
records AS (
    SELECT 'booked' AS what, booked_at::DATE AS day, source, true AS eligible FROM interviews
    UNION ALL SELECT 'cases', set_at::DATE, source, staff_class IS DISTINCT FROM '半常勤'
    FROM negotiations WHERE valid = 1
    UNION ALL SELECT 'deals', closed_at::DATE, source,
                     (staff_class IS DISTINCT FROM '半常勤') AND (sides IS DISTINCT FROM 0) FROM deals
),
counts AS (
    SELECT col_no, block, count(*) FILTER (what = 'booked') AS booked,
           count(*) FILTER (what = 'cases') AS cases, count(*) FILTER (what = 'deals') AS deals
    FROM quarters CROSS JOIN (SELECT DISTINCT block FROM lines)
    LEFT JOIN records
        ON day BETWEEN start_date AND end_date AND if(block = 'total', eligible, source = block)
    GROUP BY ALL
),
figures AS (
    SELECT row_no, col_no,
           CASE kpi WHEN 'booked' THEN booked WHEN 'cases' THEN cases WHEN 'deals' THEN deals END AS n,
           CASE kpi WHEN 'setting_rate' THEN (10000 * cases // nullif(booked, 0) + 5) // 10
                    WHEN 'close_rate' THEN (10000 * deals // nullif(cases, 0) + 5) // 10 END AS tenths
    FROM lines JOIN counts USING (block)
)
SELECT row_no::BIGINT AS row_no, col_no::INT AS col_no, formatted FROM (
    SELECT row_no, col_no,
           coalesce(n::VARCHAR, (tenths // 10) || '.' || (tenths % 10) || '%', '-') AS formatted
    FROM figures
    UNION ALL SELECT 1, col_no, strftime(start_date, '%Y/%m/%d') FROM quarters
    UNION ALL SELECT 2, col_no, strftime(end_date, '%Y/%m/%d') FROM quarters
    UNION ALL SELECT row_no, 1, block FROM lines
    UNION ALL SELECT row_no, 2, kpi FROM lines
)
