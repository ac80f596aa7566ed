-- Each move of a session from one clicked product to a different one.
SELECT session_id,
    lag(click_product_id) OVER (PARTITION BY session_id ORDER BY sec, click_product_id) AS source,
    click_product_id AS target
FROM session_actions
WHERE click_product_id > 0
QUALIFY source <> target
