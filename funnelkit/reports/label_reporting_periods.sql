WITH dated AS (SELECT DISTINCT matching_id, requested_at::DATE AS day FROM matchings),
days AS (
    SELECT first_day, unnest(generate_series(first_day, last_day(first_day), INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT date_trunc('month', day)::DATE AS first_day FROM dated)
),
numbered AS (
    SELECT *, least(5, count(*) FILTER (isodow(day) = 1 OR day = first_day)
                       OVER (PARTITION BY first_day ORDER BY day)) AS week_no
    FROM days
),
labels AS (
    SELECT day, month(day) || '月' || week_no || 'W' AS week_label,
           min(day) OVER week AS week_start, max(day) OVER week AS week_end,
           (year(day) + (month(day) >= 10)::INT - 1997) || '-' || (quarter(day) % 4 + 1) || 'Q'
               AS fiscal_label,
           day + ((12 - isodow(day)) % 7)::INT AS friday_close,
           day + (7 - isodow(day))::INT AS sunday_close
    FROM numbered WINDOW week AS (PARTITION BY first_day, week_no)
)
SELECT * EXCLUDE (day) FROM dated LEFT JOIN labels USING (day)
