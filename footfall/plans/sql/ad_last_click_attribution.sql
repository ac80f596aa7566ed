WITH credited AS (
    SELECT * FROM {order_touches}
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY delay_ms, ads_id) = 1
)
SELECT ads_id, click_count, count(order_id) AS order_count, count(DISTINCT uid) AS buyer_count,
    avg(delay_ms) / 1000 AS mean_delay_seconds
FROM (SELECT ads_id, count(*) AS click_count FROM ad_clicks GROUP BY ALL)
LEFT JOIN credited USING (ads_id)
GROUP BY ads_id, click_count
