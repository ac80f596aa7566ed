SELECT ads_id, sum(n)::BIGINT AS click_count, count(*) AS user_count,
    count(*) FILTER (n = 1) AS single_click_users,
    list(n ORDER BY n)[(50 * count(*) + 99) // 100] AS median_clicks,
    list(n ORDER BY n)[(99 * count(*) + 99) // 100] AS p99_clicks,
    max(n) AS max_clicks
FROM (SELECT ads_id, count(*) AS n FROM ad_clicks GROUP BY ads_id, uid)
GROUP BY ads_id
