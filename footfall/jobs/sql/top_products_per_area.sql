WITH leaders AS (
    SELECT * FROM {area_product_remarks}
    QUALIFY rank() OVER (PARTITION BY area ORDER BY clickcount DESC) <= 3
)
SELECT area, product_id, product_name, clickcount, city_remark
FROM leaders JOIN product_info USING (product_id)
