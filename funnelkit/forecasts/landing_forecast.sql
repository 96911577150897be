WITH items AS (
    SELECT coalesce(nullif(source, ''), 'unknown') AS source, meeting_at::DATE AS meets_on,
           CASE grade WHEN 'A' THEN 0.5 WHEN 'B' THEN 0.3 WHEN 'C' THEN 0.1 ELSE 0 END AS rate
    FROM negotiations n
    WHERE valid = 1 AND set_at::DATE <= DATE '2026-08-18'
      AND meeting_at::DATE BETWEEN DATE '2026-08-19' AND DATE '2026-09-30'
      AND NOT EXISTS (SELECT 1 FROM deals d
                      WHERE d.setting_id = n.setting_id AND closed_at::DATE <= DATE '2026-08-18')
    UNION ALL
    SELECT coalesce(nullif(source, ''), 'unknown'), NULL, 0 FROM deals
    WHERE closed_at::DATE BETWEEN DATE '2026-07-01' AND DATE '2026-08-18'
)
SELECT source, week_end, count(*) FILTER (meets_on IS NULL) AS confirmed,
       count(*) FILTER (meets_on BETWEEN week_end - 6 AND week_end) AS scheduled,
       count(*) FILTER (meets_on BETWEEN week_end - 6 AND week_end AND rate = 0) AS ungraded,
       sum(if(meets_on BETWEEN week_end - 6 AND week_end, rate, 0))::DOUBLE AS expected,
       (confirmed + sum(if(meets_on <= week_end, rate, 0)))::DOUBLE AS landing
FROM items, (SELECT DATE '2026-08-23' + 7 * n::INT AS week_end FROM range(7) weeks(n))
GROUP BY 1, 2
