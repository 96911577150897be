WITH meetings AS (
    SELECT date_trunc('quarter', meeting_at)::DATE AS quarter_start, set_at::DATE AS set_on,
           least(meeting_at, (SELECT min(closed_at) FROM deals d
                              WHERE d.setting_id = n.setting_id))::DATE AS ends_on,
           CASE grade WHEN 'A' THEN 0.5 WHEN 'B' THEN 0.3 WHEN 'C' THEN 0.1 ELSE 0 END AS rate
    FROM negotiations n WHERE valid = 1 AND meeting_at IS NOT NULL
),
closings AS (
    SELECT date_trunc('quarter', closed_at)::DATE AS quarter_start, closed_at::DATE AS closed_on
    FROM deals WHERE closed_at IS NOT NULL
),
days AS (
    SELECT quarter_start,
           unnest(range(quarter_start, quarter_start + INTERVAL 3 MONTH, INTERVAL 1 DAY))::DATE AS as_of
    FROM (SELECT quarter_start FROM meetings WHERE set_on < ends_on
          UNION SELECT quarter_start FROM closings)
),
figures AS (
    SELECT *,
           (SELECT count(*) FROM closings c
            WHERE c.quarter_start = s.quarter_start AND closed_on <= as_of) AS confirmed,
           (SELECT coalesce(sum(rate), 0)::DOUBLE FROM meetings m
            WHERE m.quarter_start = s.quarter_start AND set_on <= as_of AND as_of < ends_on) AS expected,
           (SELECT count(*) FROM closings c WHERE c.quarter_start = s.quarter_start) AS final_deals
    FROM days s WHERE isodow(as_of) = 7
)
SELECT *, confirmed + expected AS landing, final_deals - landing AS shortfall FROM figures
