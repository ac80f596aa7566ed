SELECT click_category_id AS cid, session_id, count(*) AS click_count
FROM selected_actions
WHERE kind = 'click'
GROUP BY ALL
