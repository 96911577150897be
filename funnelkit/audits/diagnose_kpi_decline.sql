WITH entries AS (
    SELECT * FROM staff QUALIFY row_number() OVER (PARTITION BY agent_id ORDER BY staff_row) = 1
),
cases AS (
    SELECT level,
           coalesce(nullif(CASE level WHEN 'team' THEN team WHEN 'section' THEN section ELSE 'all' END,
                           ''), 'unassigned') AS unit,
           coalesce(nullif(source, ''), 'unknown') AS source,
           CASE WHEN response_tag = '#反響承認#' THEN 'response' WHEN ownership = '自' THEN 'own'
                WHEN ownership = '他' THEN 'other' ELSE 'unknown' END AS route,
           date_trunc('quarter', set_at::DATE + ((12 - isodow(set_at)) % 7)::INT)::DATE AS closed_in,
           loaded_at::DATE <= closed_in + INTERVAL 3 MONTH AS in_time,
           date_trunc('quarter', set_at)::DATE AS dated_in
    FROM negotiations LEFT JOIN entries USING (agent_id),
         (VALUES ('team'), ('section'), ('company')) levels(level)
    WHERE valid = 1
),
open_days AS (
    SELECT date_trunc('quarter', day)::DATE AS q,
           count(*) FILTER (isodow(day) <= 5 AND NOT EXISTS (
               SELECT 1 FROM report_periods WHERE kind = 'holiday' AND day BETWEEN start_date AND end_date
           )) AS d
    FROM range(DATE '2024-10-01', DATE '2026-10-01', INTERVAL 1 DAY) days(day) GROUP BY q
),
quarters AS (
    SELECT q, d, lag(q) OVER (ORDER BY q) AS earlier, lag(d) OVER (ORDER BY q) AS p
    FROM open_days QUALIFY earlier IS NOT NULL
),
segments AS (
    SELECT q, d, p, level, unit, source, route,
           count(*) FILTER (dated_in = q) AS actual, count(*) FILTER (dated_in = earlier) AS b,
           count(*) FILTER (closed_in = q) - count(*) FILTER (closed_in = earlier) AS closed_change,
           count(*) FILTER (closed_in = q AND in_time)
               - count(*) FILTER (closed_in = earlier AND in_time) AS reported_change
    FROM cases, quarters WHERE dated_in IN (q, earlier) OR closed_in IN (q, earlier)
    GROUP BY q, d, p, level, unit, CUBE (source, route)
),
scored AS (
    SELECT q AS quarter_start, level, unit, source, route, actual, b AS actual_before, reported_change,
           reported_change - closed_change AS late_effect, closed_change - (actual - b) AS closing_effect,
           b * (d - p) / nullif(p, 0) AS day_effect, (actual * p - b * d) / nullif(p, 0) AS real_change,
           real_change / nullif(sqrt(b * d / nullif(p, 0)), 0) AS score
    FROM segments
)
SELECT *, CASE WHEN score IS NOT NULL
               THEN rank() OVER (PARTITION BY quarter_start ORDER BY round(score, 6) NULLS LAST)
          END AS decline_rank
FROM scored
