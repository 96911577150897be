WITH cells AS (SELECT * FROM sheet_cells WHERE sheet = 'ads'),
headers AS (
    SELECT book_id, sheet, formatted AS field, min(col_no) AS col_no
    FROM cells WHERE row_no = 1 GROUP BY ALL
),
fields AS (
    SELECT book_id, sheet, row_no,
           max(coalesce(raw, formatted)) FILTER (field = 'day') AS day,
           max(coalesce(raw, formatted)) FILTER (field = 'campaign') AS campaign,
           max(coalesce(raw, formatted)) FILTER (field = 'impressions') AS impressions,
           max(coalesce(raw, formatted)) FILTER (field = 'clicks') AS clicks,
           max(coalesce(raw, formatted)) FILTER (field = 'conversions') AS conversions,
           max(coalesce(raw, formatted)) FILTER (field = 'spend') AS spend
    FROM cells LEFT JOIN headers USING (book_id, sheet, col_no)
    WHERE row_no >= 2
    GROUP BY ALL
),
used AS MATERIALIZED (
    SELECT * FROM fields
    WHERE regexp_full_match(day, '[0-9]{5}')
      AND regexp_full_match(impressions, '-?[0-9]{1,12}')
      AND regexp_full_match(clicks, '-?[0-9]{1,12}')
      AND regexp_full_match(conversions, '-?[0-9]{1,12}')
      AND regexp_full_match(spend, '-?[0-9]{1,12}')
),
sums AS (
    SELECT coalesce(nullif(campaign, ''), 'unknown') AS campaign,
           date_trunc('month', DATE '1899-12-30' + day::INT)::DATE AS month_start,
           count(*) AS row_count,
           sum(impressions::BIGINT)::BIGINT AS impressions,
           sum(clicks::BIGINT)::BIGINT AS clicks,
           sum(conversions::BIGINT)::BIGINT AS conversions,
           sum(spend::BIGINT)::BIGINT AS spend
    FROM used GROUP BY 1, 2
)
SELECT *, clicks / nullif(impressions, 0) AS ctr, conversions / nullif(clicks, 0) AS cvr,
       spend / nullif(conversions, 0) AS cpa
FROM sums
