WITH weeks AS (
    SELECT week_start, click_product_id AS product_id, count(DISTINCT user_id) AS user_count
    FROM timed_actions
    WHERE click_product_id > 0
    GROUP BY ALL
), gains AS (
    SELECT w.*, coalesce(p.user_count, 0) AS previous_count, w.user_count - previous_count AS gain
    FROM weeks w
    LEFT JOIN weeks p ON p.product_id = w.product_id AND p.week_start = w.week_start - 7
)
SELECT week_start,
    row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, product_id)::INT AS place,
    product_id, user_count, previous_count, gain
FROM gains
WHERE gain > 0
QUALIFY place <= 10
