WITH mentions AS (
    SELECT 'click' AS stage, click_product_id::VARCHAR AS product
    FROM user_visit_action WHERE click_product_id > 0
    UNION ALL SELECT 'order', unnest(string_split(order_product_ids, ',')) FROM user_visit_action
    UNION ALL SELECT 'pay', unnest(string_split(pay_product_ids, ',')) FROM user_visit_action
)
SELECT product,
    (SELECT min(product_name) FROM product_info WHERE product_id::VARCHAR = product)
        AS product_name,
    count(*) FILTER (stage = 'click') AS click_count,
    count(*) FILTER (stage = 'order') AS order_count,
    count(*) FILTER (stage = 'pay') AS pay_count,
    order_count / nullif(click_count, 0) AS order_rate,
    pay_count / nullif(order_count, 0) AS pay_rate
FROM mentions
WHERE product <> ''
GROUP BY product
