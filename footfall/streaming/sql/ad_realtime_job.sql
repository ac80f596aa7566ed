SELECT 'UserAdsCount' AS store_key, concat_ws(':', uid, click_date, ads_id) AS field,
    click_count::VARCHAR AS content
FROM {user_ad_counts}
UNION ALL
SELECT 'blacklist', uid, NULL FROM {ad_blacklist}
UNION ALL
SELECT 'date:area:city:ads', concat_ws(':', click_date, area, city, ads_id), count(*)::VARCHAR
FROM ad_clicks
GROUP BY 2
UNION ALL
SELECT 'top3_ads_per_day:' || click_date, area, top_ads FROM {top_ads_per_area}
UNION ALL
SELECT 'last_hour_ads_click', ads_id::VARCHAR, minute_counts FROM {last_hour_ad_clicks}
