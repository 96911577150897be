WITH weeks AS (SELECT * FROM report_periods WHERE kind = 'week'),
records AS (
    SELECT DISTINCT period_id, 'matchings' AS kpi, matching_id AS record_id,
           loaded_at < end_date + 2 AS in_first, true AS in_final
    FROM weeks JOIN matchings ON requested_at::DATE BETWEEN start_date AND end_date
    UNION ALL
    SELECT period_id, 'approvals', p.proposal_id,
           bool_or(p.loaded_at < end_date + 2 AND NOT EXISTS (
               SELECT 1 FROM proposals h WHERE h.proposal_id = p.proposal_id
                   AND h.version > p.version AND h.loaded_at < end_date + 2)),
           bool_or(NOT EXISTS (
               SELECT 1 FROM proposals h WHERE h.proposal_id = p.proposal_id
                   AND h.version > p.version))
    FROM weeks JOIN proposals p ON judgement = 1 AND judged_at::DATE BETWEEN start_date AND end_date
    GROUP BY 1, 2, 3
)
SELECT period_id, kpi,
       count(*) FILTER (in_first) AS first_count, count(*) FILTER (in_final) AS final_count,
       count(*) FILTER (in_final AND NOT in_first) AS added,
       count(*) FILTER (in_first AND NOT in_final) AS removed
FROM (SELECT period_id, unnest(['matchings', 'approvals']) AS kpi FROM weeks)
LEFT JOIN records USING (period_id, kpi)
GROUP BY 1, 2
