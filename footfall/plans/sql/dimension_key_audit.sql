WITH listed AS (
    SELECT 'user' AS dimension, user_id AS key_id, to_json(u)::VARCHAR AS content FROM user_info u
    UNION ALL SELECT 'product', product_id, to_json(p)::VARCHAR FROM product_info p
    UNION ALL SELECT 'city', city_id, to_json(c)::VARCHAR FROM city_info c
), used AS (
    SELECT 'user' AS dimension, user_id AS key_id FROM user_visit_action
    UNION ALL SELECT 'product', click_product_id FROM user_visit_action WHERE click_product_id > 0
    UNION ALL SELECT 'city', city_id FROM user_visit_action
)
SELECT dimension, key_id,
    CASE count(DISTINCT content) WHEN 0 THEN 'missing' WHEN 1 THEN 'copied'
        ELSE 'conflicting' END AS problem,
    count(content) AS dimension_rows,
    count(*) - count(content) AS action_count
FROM (SELECT * FROM listed UNION ALL BY NAME SELECT * FROM used)
GROUP BY dimension, key_id
HAVING count(content) <> 1
