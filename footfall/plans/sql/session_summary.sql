SELECT session_id, min(user_id) AS user_id, min(ts) AS start_time, max(ts) AS end_time,
    max(sec) - min(sec) AS duration_seconds,
    first(page_id ORDER BY sec, page_id) AS entry_page,
    last(page_id ORDER BY sec, page_id) AS exit_page,
    count(*) AS action_count,
    count(*) FILTER (kind = 'search') AS search_count,
    count(*) FILTER (kind = 'click') AS click_count,
    count(*) FILTER (kind = 'order') AS order_count,
    count(*) FILTER (kind = 'pay') AS pay_count
FROM session_actions
GROUP BY session_id
