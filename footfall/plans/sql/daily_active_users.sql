WITH dated AS (
    SELECT *, min(action_date) OVER (PARTITION BY user_id) AS first_date FROM timed_actions
)
SELECT action_date, count(DISTINCT user_id) AS active_users,
    count(DISTINCT user_id) FILTER (first_date = action_date) AS new_users,
    count(DISTINCT user_id) FILTER (pay_category_ids IS NOT NULL) AS paying_users,
    count(DISTINCT session_id) AS session_count,
    (SELECT count(DISTINCT w.user_id) FROM dated w
     WHERE w.action_date BETWEEN d.action_date - 6 AND d.action_date) AS weekly_users
FROM dated d
GROUP BY action_date
