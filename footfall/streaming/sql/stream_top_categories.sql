SELECT action_date,
    row_number() OVER (
        PARTITION BY action_date ORDER BY click_count DESC, order_count DESC, pay_count DESC, cid
    )::INT AS place,
    cid, click_count, order_count, pay_count
FROM {daily_category_counts}
QUALIFY place <= 10
