WITH days AS (
    SELECT period_id, start_date, end_date,
           unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS as_of
    FROM report_periods WHERE kind = 'quarter'
),
sundays AS (SELECT * FROM days WHERE isodow(as_of) = 7),
meetings AS (
    SELECT *, (SELECT min(closed_at)::DATE FROM deals d WHERE d.setting_id = n.setting_id) AS closed_on
    FROM negotiations n WHERE valid = 1
),
entries AS (
    SELECT period_id, as_of, source, grade, 0 AS confirmed, 1 AS scheduled,
           if(closed_on <= end_date, 1, 0) AS closing, 0 AS final
    FROM sundays JOIN meetings ON set_at::DATE <= as_of AND as_of < meeting_at::DATE
    WHERE meeting_at::DATE <= end_date AND (closed_on IS NULL OR closed_on > as_of)
    UNION ALL
    SELECT period_id, as_of, source, NULL, if(closed_at::DATE <= as_of, 1, 0), 0, 0, 1
    FROM sundays JOIN deals ON closed_at::DATE BETWEEN start_date AND end_date
),
dense AS (
    FROM entries UNION ALL
    SELECT period_id, as_of, source, NULL, 0, 0, 0, 0
    FROM sundays JOIN (SELECT DISTINCT period_id, source FROM entries) USING (period_id)
),
positions AS (
    SELECT period_id, as_of, is_total,
           if(is_total, 'all', coalesce(nullif(source, ''), 'unknown')) AS source,
           sum(confirmed)::BIGINT AS confirmed, sum(scheduled)::BIGINT AS scheduled,
           sum(confirmed + closing)::BIGINT AS realised, sum(final)::BIGINT AS final,
           count(*) FILTER (grade = 'A') AS a, count(*) FILTER (grade = 'B') AS b,
           count(*) FILTER (grade = 'C') AS c
    FROM dense, (VALUES (true), (false)) levels(is_total) GROUP BY 1, 2, 3, 4
),
sizes AS (SELECT DISTINCT unnest([a, b, c]) AS n FROM positions),
ways AS (
    SELECT n, k, exp(lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1)) AS choices
    FROM (SELECT n, unnest(range(n + 1)) AS k FROM sizes)
),
masses AS (
    SELECT a, b, c, x.k + y.k + z.k AS closed,
           fsum(x.choices * pow(0.5, a) * y.choices * pow(0.3, y.k) * pow(0.7, b - y.k)
                * z.choices * pow(0.1, z.k) * pow(0.9, c - z.k)) AS mass
    FROM (SELECT DISTINCT a, b, c FROM positions)
    JOIN ways x ON x.n = a JOIN ways y ON y.n = b JOIN ways z ON z.n = c
    GROUP BY ALL
),
summed AS (SELECT *, 1e-9 + sum(mass) OVER (PARTITION BY a, b, c ORDER BY closed) AS reached FROM masses),
ranges AS (
    SELECT a, b, c, min(closed) FILTER (reached >= 0.1) AS low,
           min(closed) FILTER (reached >= 0.5) AS middle, min(closed) FILTER (reached >= 0.9) AS high,
           fsum(mass) FILTER (reached >= 0.1 AND reached - mass < 0.9) AS interval_probability
    FROM summed GROUP BY ALL
)
SELECT period_id, as_of, is_total, source, confirmed, scheduled, confirmed + low AS p10,
       confirmed + middle AS p50, confirmed + high AS p90, interval_probability, realised, final,
       realised BETWEEN p10 AND p90 AS realised_covered, final BETWEEN p10 AND p90 AS final_covered
FROM positions JOIN ranges USING (a, b, c)
