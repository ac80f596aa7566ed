WITH moves AS (
    SELECT session_id, page_id AS to_page,
        lag(page_id, 1, 0) OVER (PARTITION BY session_id ORDER BY sec, page_id) AS from_page
    FROM session_actions
)
SELECT from_page, to_page, count(*) AS jumps, count(DISTINCT session_id) AS session_count,
    count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS from_share
FROM moves
GROUP BY from_page, to_page
