WITH clicks AS (
    SELECT *, event_time + INTERVAL 8 HOUR AS clock, clock::DATE AS day FROM ad_clicks
), counts AS (
    SELECT uid, day, ads_id, count(*) AS n FROM clicks GROUP BY ALL
)
SELECT 'UserAdsCount' AS store_key, concat_ws(':', uid, day, ads_id) AS field, n::VARCHAR AS content
FROM counts
UNION ALL
SELECT 'blacklist', uid, NULL
FROM (SELECT uid FROM prior_bans UNION SELECT uid::VARCHAR FROM counts WHERE n > 100)
UNION ALL
SELECT 'date:area:city:ads', concat_ws(':', day, area, city, ads_id), count(*)::VARCHAR
FROM clicks GROUP BY 2
UNION ALL
SELECT 'top3_ads_per_day:' || day, area,
    '{' || array_to_string(list('"' || ads_id || '":' || n ORDER BY n DESC, ads_id)[:3], ',') || '}'
FROM (SELECT day, area, ads_id, count(*) AS n FROM clicks GROUP BY ALL)
GROUP BY day, area
UNION ALL
SELECT 'last_hour_ads_click', ads_id::VARCHAR,
    '{' || string_agg('"' || label || '":' || n, ',' ORDER BY label) || '}'
FROM (
    SELECT ads_id, strftime(clock, '%H:%M') AS label, count(*) AS n FROM clicks
    WHERE arrived_us // 10000000 > (SELECT max(arrived_us) // 10000000 - 360 FROM clicks)
    GROUP BY ALL
)
GROUP BY ads_id
