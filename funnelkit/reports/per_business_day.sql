WITH single_matchings AS (SELECT DISTINCT * FROM matchings),
periods AS (SELECT * FROM report_periods WHERE kind IN ('week', 'month', 'quarter')),
open_days AS (
    SELECT * FROM (
        SELECT period_id, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS day
        FROM periods)
    WHERE isodow(day) <= 5 AND NOT EXISTS (
        SELECT 1 FROM report_periods h
        WHERE h.kind = 'holiday' AND day BETWEEN h.start_date AND h.end_date)
),
counts AS (
    SELECT period_id,
           (SELECT count(*)::INT FROM open_days d WHERE d.period_id = p.period_id) AS business_days,
           (SELECT count(*) FROM interviews i WHERE i.kind IS DISTINCT FROM 0
                AND held_at::DATE BETWEEN start_date AND end_date) AS interviews,
           (SELECT count(*) FROM single_matchings
                WHERE requested_at::DATE BETWEEN start_date AND end_date) AS matchings,
           (SELECT count(*) FROM negotiations
                WHERE valid = 1 AND set_at::DATE BETWEEN start_date AND end_date) AS settings
    FROM periods p
)
SELECT *, interviews / nullif(business_days, 0) AS interviews_per_day,
       matchings / nullif(business_days, 0) AS matchings_per_day,
       settings / nullif(business_days, 0) AS settings_per_day
FROM counts
