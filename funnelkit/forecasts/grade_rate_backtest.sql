WITH used AS (
    SELECT grade, date_trunc('quarter', meeting_at)::DATE AS met_in,
           (SELECT min(closed_at) FROM deals d WHERE d.setting_id = n.setting_id) AS closed_at
    FROM negotiations n WHERE valid = 1 AND meeting_at IS NOT NULL AND grade IN ('A', 'B', 'C')
)
SELECT grade, quarter_start,
       count(*) FILTER (met_in = quarter_start) AS meetings,
       count(closed_at) FILTER (met_in = quarter_start) AS closed,
       count(*) FILTER (met_in < quarter_start) AS prior_meetings,
       count(*) FILTER (met_in < quarter_start AND closed_at < quarter_start) AS prior_closed,
       prior_closed / nullif(prior_meetings, 0) AS prior_rate, meetings * prior_rate AS expected
FROM (SELECT DISTINCT grade, met_in AS quarter_start FROM used) JOIN used USING (grade)
GROUP BY 1, 2
