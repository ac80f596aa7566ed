WITH members AS (
    SELECT user_id, min(week_start) AS cohort_week,
        count(*) OVER (PARTITION BY min(week_start)) AS cohort_size
    FROM timed_actions
    GROUP BY user_id
)
SELECT cohort_week, ((week_start - cohort_week) // 7)::INT AS weeks_later, cohort_size,
    count(DISTINCT user_id) AS active_users, count(DISTINCT user_id) / cohort_size AS retention
FROM timed_actions JOIN members USING (user_id)
GROUP BY cohort_week, weeks_later, cohort_size
