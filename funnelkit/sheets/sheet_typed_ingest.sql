WITH cells AS (SELECT * FROM sheet_cells WHERE sheet = 'ads'),
headers AS (
    SELECT book_id, sheet, formatted AS field, min(col_no) AS col_no
    FROM cells WHERE row_no = 1 GROUP BY ALL
),
fields AS (
    SELECT book_id, sheet, row_no,
           max(nullif(trim(formatted, ' '), '')) FILTER (field = 'day') AS day,
           max(nullif(trim(formatted, ' '), '')) FILTER (field = 'campaign') AS campaign,
           max(nullif(trim(formatted, ' '), '')) FILTER (field = 'impressions') AS impressions,
           max(nullif(trim(formatted, ' '), '')) FILTER (field = 'clicks') AS clicks,
           max(nullif(trim(formatted, ' '), '')) FILTER (field = 'conversions') AS conversions,
           max(nullif(trim(formatted, ' '), '')) FILTER (field = 'spend') AS spend
    FROM cells LEFT JOIN headers USING (book_id, sheet, col_no)
    WHERE row_no >= 2
    GROUP BY ALL
),
typed AS (
    SELECT book_id, row_no,
           if(regexp_full_match(day, '[1-9][0-9]{3}/[0-9]{1,2}/[0-9]{1,2}'),
              try_strptime(day, '%Y/%m/%d')::DATE, NULL) AS day,
           campaign,
           if(regexp_full_match(impressions, amount),
              try_cast(regexp_replace(impressions, '[¥,]', '', 'g') AS BIGINT), NULL) AS impressions,
           if(regexp_full_match(clicks, amount),
              try_cast(regexp_replace(clicks, '[¥,]', '', 'g') AS BIGINT), NULL) AS clicks,
           if(regexp_full_match(conversions, amount),
              try_cast(regexp_replace(conversions, '[¥,]', '', 'g') AS BIGINT), NULL) AS conversions,
           if(regexp_full_match(spend, amount),
              try_cast(regexp_replace(spend, '[¥,]', '', 'g') AS BIGINT), NULL) AS spend
    FROM fields, (SELECT '-?¥?([0-9]{1,18}|[0-9]{1,3}(,[0-9]{3}){1,5})' AS amount)
)
SELECT t.*,
       concat_ws(',',
           if(f.day IS NOT NULL AND t.day IS NULL, 'day', NULL),
           if(f.impressions IS NOT NULL AND t.impressions IS NULL, 'impressions', NULL),
           if(f.clicks IS NOT NULL AND t.clicks IS NULL, 'clicks', NULL),
           if(f.conversions IS NOT NULL AND t.conversions IS NULL, 'conversions', NULL),
           if(f.spend IS NOT NULL AND t.spend IS NULL, 'spend', NULL)) AS failed_columns
FROM typed t JOIN fields f USING (book_id, row_no)
