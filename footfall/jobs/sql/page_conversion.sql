-- Without the task id, which is new for every run.
WITH moves AS (
    SELECT page_id AS b,
        lag(page_id) OVER (PARTITION BY session_id ORDER BY action_time NULLS FIRST, page_id) AS a,
        count(*) OVER (PARTITION BY page_id) AS views
    FROM selected_actions
)
SELECT a || '-' || b AS page_jump, count(*) AS jumps, views,
    floor(count(*) * 1000 / views + 0.5) / 10 AS ratio
FROM moves
WHERE a BETWEEN 1 AND 6 AND b = a::HUGEINT + 1
GROUP BY a, b, views
