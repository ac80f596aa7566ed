WITH paused AS (
    SELECT *, (sec - lag(sec) OVER (PARTITION BY user_id ORDER BY sec) > 1800) IS TRUE AS opens
    FROM timed_actions
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY sec) AS visit FROM paused
)
SELECT user_id, min(ts) AS start_time, max(ts) AS end_time, count(*) AS action_count,
    count(DISTINCT session_id) AS session_count
FROM numbered
GROUP BY user_id, visit
