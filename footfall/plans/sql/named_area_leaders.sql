SELECT product_id, area, clickcount, place, product_name, extend_info
FROM {area_leaders} JOIN product_info USING (product_id)
