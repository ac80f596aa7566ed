SELECT ads_id, sum(share) AS credit, count(*) AS touch_count,
    count(DISTINCT order_id) AS assisted_orders
FROM (SELECT *, 1 / count(*) OVER (PARTITION BY order_id) AS share FROM {order_touches})
GROUP BY ads_id
