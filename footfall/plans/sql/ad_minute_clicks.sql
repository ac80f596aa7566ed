SELECT ads_id, strftime(event_time, '%H:%M') AS minute, count(*) AS click_count
FROM ad_clicks
GROUP BY ALL
