WITH moves AS (
    SELECT action_date, page_id AS b,
        lag(page_id) OVER (PARTITION BY session_id ORDER BY sec, page_id) AS a,
        count(*) OVER (PARTITION BY action_date, page_id) AS views
    FROM session_actions
)
SELECT action_date, a || '-' || b AS page_jump, count(*) AS jumps, views,
    floor(count(*) * 1000 / views + 0.5) / 10 AS ratio
FROM moves
WHERE a BETWEEN 1 AND 6 AND b = a::HUGEINT + 1
GROUP BY action_date, a, b, views
