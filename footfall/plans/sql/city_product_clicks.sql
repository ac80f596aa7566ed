SELECT city_id, product_id, clicks, city_name, area
FROM (
    SELECT city_id, click_product_id AS product_id, count(*) AS clicks
    FROM {product_clicks}
    GROUP BY ALL
) JOIN city_info USING (city_id)
