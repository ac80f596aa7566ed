-- Without the task id, which is new for every run.
SELECT click_category_id AS cid, session_id, count(*) AS click_count
FROM selected_actions
WHERE kind = 'click' AND click_category_id::VARCHAR IN (SELECT cid FROM {top_categories})
GROUP BY click_category_id, session_id
QUALIFY row_number() OVER (
    PARTITION BY click_category_id ORDER BY count(*) DESC, session_id NULLS FIRST
) <= 10
