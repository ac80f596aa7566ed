SELECT area, click_product_id AS product_id, count(*) AS clickcount
FROM {product_clicks} JOIN city_info USING (city_id)
GROUP BY ALL
