WITH users AS (
    SELECT coalesce(peak, 0) AS peak, clicks, is_fraud
    FROM {user_peaks} FULL JOIN fraud_reviews ON user_id = uid
)
SELECT threshold,
    count(*) FILTER (peak > threshold) AS banned_users,
    coalesce(sum(clicks) FILTER (peak > threshold), 0)::BIGINT AS banned_clicks,
    count(*) FILTER (peak > threshold AND is_fraud) AS fraud_banned,
    count(*) FILTER (peak > threshold AND NOT is_fraud) AS honest_banned,
    count(*) FILTER (peak <= threshold AND is_fraud) AS fraud_missed
FROM (SELECT unnest([5, 10, 20, 50, 100, 200, 500]) AS threshold) LEFT JOIN users ON true
GROUP BY threshold
