SELECT click_date, area, city, ads_id, count(*) AS click_count FROM ad_clicks GROUP BY ALL
