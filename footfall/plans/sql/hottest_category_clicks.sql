SELECT * EXCLUDE (ts, kind, cids)
FROM selected_actions
WHERE kind = 'click' AND click_category_id::VARCHAR IN (SELECT cid FROM {top_categories})
