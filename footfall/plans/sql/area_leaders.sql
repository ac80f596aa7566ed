SELECT * REPLACE (place::INT AS place) FROM {area_product_ranks} WHERE place <= 3
