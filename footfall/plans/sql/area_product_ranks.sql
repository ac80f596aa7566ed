SELECT *, rank() OVER (PARTITION BY area ORDER BY clickcount DESC) AS place
FROM {area_product_clicks}
