SELECT uid, click_date, ads_id, count(*) AS click_count FROM ad_clicks GROUP BY ALL
