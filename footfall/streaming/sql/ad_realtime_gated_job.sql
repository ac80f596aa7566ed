WITH passed AS {passing_clicks}
SELECT 'UserAdsCount' AS store_key, concat_ws(':', uid, click_date, ads_id) AS field,
    click_count::VARCHAR AS content
FROM {user_ad_counts}
UNION ALL
SELECT 'blacklist', uid, NULL FROM {ad_blacklist}
UNION ALL
SELECT 'date:area:city:ads', concat_ws(':', click_date, area, city, ads_id), count(*)::VARCHAR
FROM passed
GROUP BY 2
UNION ALL
SELECT 'top3_ads_per_day:' || click_date, area,
    '{' || array_to_string(list('"' || ads_id || '":' || n ORDER BY n DESC, ads_id)[:3], ',') || '}'
FROM (SELECT click_date, area, ads_id, count(*) AS n FROM passed GROUP BY ALL)
GROUP BY click_date, area
UNION ALL
SELECT 'last_hour_ads_click', ads_id::VARCHAR,
    '{' || string_agg('"' || label || '":' || n, ',' ORDER BY label) || '}'
FROM (
    SELECT ads_id, strftime(event_time, '%H:%M') AS label, count(*) AS n
    FROM passed
    WHERE arrived_us // 10000000 > (SELECT max(arrived_us) // 10000000 - 360 FROM ad_clicks)
    GROUP BY ALL
)
GROUP BY ads_id
