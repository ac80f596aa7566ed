WITH buyers AS (
    SELECT user_id, (max(max(action_date)) OVER () - max(action_date))::INT AS recency_days,
        count(*) AS payment_count,
        sum(len(regexp_extract_all(pay_product_ids, '[^,]+')))::BIGINT AS item_count
    FROM timed_actions
    WHERE regexp_matches(pay_product_ids, '[^,]')
    GROUP BY user_id
)
SELECT * EXCLUDE (n),
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY payment_count) - 1) // n)::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY item_count) - 1) // n)::INT AS volume_score
FROM (SELECT *, count(*) OVER () AS n FROM buyers)
