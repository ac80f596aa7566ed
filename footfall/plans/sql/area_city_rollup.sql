SELECT CASE grouping(area, city_id) WHEN 0 THEN 'city' WHEN 1 THEN 'area' ELSE 'total' END AS grain,
    area, city_id, count(*) AS action_count, count(DISTINCT user_id) AS user_count,
    count(*) FILTER (kind = 'click') AS click_count,
    count(*) FILTER (kind = 'order') AS order_count,
    count(*) FILTER (kind = 'pay') AS pay_count
FROM actions
LEFT JOIN (SELECT city_id, min(area) AS area FROM city_info GROUP BY ALL) USING (city_id)
GROUP BY ROLLUP (area, city_id)
