WITH booked AS (
    SELECT matching_id, is_a,
           date_trunc('month', requested_at::DATE
               + ((if(is_a, 12, 14) - isodow(requested_at)) % 7)::INT)::DATE AS month_start
    FROM matchings, (VALUES (true), (false)) reports(is_a) WHERE requested_at IS NOT NULL
),
counts AS (
    SELECT month_start, count(*) FILTER (is_a) AS rows_a,
           count(DISTINCT matching_id) FILTER (is_a) AS count_a,
           count(DISTINCT matching_id) FILTER (NOT is_a) AS count_b
    FROM booked GROUP BY 1
),
days AS (
    SELECT month_start,
           unnest(generate_series(month_start, last_day(month_start), INTERVAL 1 DAY))::DATE AS day
    FROM counts
),
lengths AS (
    SELECT month_start, (count(*) FILTER (isodow(day) <= 5))::INT AS weekdays,
           (count(*) FILTER (is_open))::INT AS business_days
    FROM (SELECT *, isodow(day) <= 5 AND NOT EXISTS (
        SELECT 1 FROM report_periods h
        WHERE h.kind = 'holiday' AND day BETWEEN h.start_date AND h.end_date) AS is_open FROM days)
    GROUP BY 1
)
SELECT *, rows_a / weekdays AS rate_a, count_b / nullif(business_days, 0) AS rate_b,
       (count_b - count_a) / weekdays AS closing_effect,
       count_b * (weekdays - business_days) / nullif(weekdays * business_days, 0) AS day_effect,
       (count_a - rows_a) / weekdays AS remainder
FROM counts JOIN lengths USING (month_start)
