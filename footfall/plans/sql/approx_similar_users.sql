WITH items AS (
    SELECT user_id, click_product_id, count(*) OVER (PARTITION BY user_id) AS size
    FROM user_visit_action
    WHERE click_product_id > 0
    GROUP BY user_id, click_product_id
    QUALIFY size >= 5
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_count,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM items a JOIN items b ON a.click_product_id = b.click_product_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size
HAVING jaccard >= 0.5
