-- The first of several equal actions makes one jump, and the others together make a second row.
WITH moves AS (
    SELECT session_id, action_time, page_id AS to_page, lag(page_id, 1, 0) OVER visit AS from_page,
        (action_time, page_id) IS DISTINCT FROM lag((action_time, page_id)) OVER visit AS is_first
    FROM selected_actions
    WINDOW visit AS (PARTITION BY session_id ORDER BY action_time NULLS FIRST, page_id)
)
SELECT session_id, action_time, from_page, to_page, count(*) AS jumps
FROM moves
GROUP BY session_id, action_time, from_page, to_page, is_first
