SELECT click_date, area,
    '{' || array_to_string(list('"' || ads_id || '":' || n ORDER BY n DESC, ads_id)[:3], ',') || '}'
        AS top_ads
FROM (SELECT click_date, area, ads_id, count(*) AS n FROM ad_clicks GROUP BY ALL)
GROUP BY click_date, area
