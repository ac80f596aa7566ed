-- Without the task id, which is new for every run.
SELECT * FROM {category_counts}
ORDER BY click_count DESC, order_count DESC, pay_count DESC, cid
LIMIT 10
