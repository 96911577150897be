WITH used AS (
    SELECT setting_id, date_trunc('quarter', set_at)::DATE AS quarter_start,
           if(kind = 2, 'renegotiation', 'new') AS kind_class,
           CASE date_diff('month', date_trunc('quarter', interview_at), date_trunc('quarter', set_at))
               WHEN 0 THEN 'this_quarter' WHEN 3 THEN 'last_quarter' WHEN 6 THEN 'two_back'
               ELSE 'unknown' END AS origin
    FROM negotiations
    WHERE valid = 1 AND source = 'ads' AND set_at IS NOT NULL AND kind IN (0, 1, 2)
)
SELECT quarter_start, kind_class, origin, count(setting_id) AS cases
FROM (SELECT DISTINCT quarter_start FROM used)
CROSS JOIN (VALUES ('new'), ('renegotiation')) kinds(kind_class)
CROSS JOIN (VALUES ('this_quarter'), ('last_quarter'), ('two_back'), ('unknown')) origins(origin)
LEFT JOIN used USING (quarter_start, kind_class, origin)
GROUP BY ALL
