WITH last_interviews AS (
    SELECT period_id, start_date, end_date, candidate_id, held_at,
           coalesce(nullif(source, ''), 'unknown') AS source
    FROM report_periods w JOIN interviews i ON held_at::DATE <= end_date
    WHERE w.kind = 'week' AND i.kind IS DISTINCT FROM 0 AND candidate_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY period_id, candidate_id ORDER BY held_at DESC, interview_id DESC) = 1
),
members AS (
    SELECT period_id, source, held_at::DATE >= start_date AS is_fresh,
           count(*) FILTER (requested_at >= held_at) = 0 AS is_unmatched,
           count(DISTINCT matching_id) FILTER (requested_at::DATE >= start_date) AS in_week
    FROM last_interviews l LEFT JOIN matchings m
        ON m.candidate_id = l.candidate_id AND requested_at::DATE <= end_date
    WHERE end_date < held_at::DATE + INTERVAL 6 MONTH
      AND NOT EXISTS (
          SELECT 1 FROM deals d WHERE d.candidate_id = l.candidate_id AND closed_at::DATE <= end_date)
    GROUP BY period_id, l.candidate_id, source, is_fresh
),
company_side AS (
    SELECT * FROM staff
    QUALIFY row_number() OVER (PARTITION BY agent_id ORDER BY staff_row) = 1 AND role = 'ミドル企業'
)
SELECT period_id, source, count(*) AS pool, count(*) FILTER (is_fresh) AS fresh,
       count(*) FILTER (is_unmatched) AS unmatched, sum(in_week)::BIGINT AS matchings,
       sum(in_week) / count(*) AS matchings_per_candidate,
       count(*) / (SELECT nullif(count(*), 0) FROM company_side) AS pool_per_agent
FROM members GROUP BY period_id, source
