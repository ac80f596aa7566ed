-- Without the task id, which is new for every run.
SELECT 'category_top10' AS report, cid AS item, NULL::VARCHAR AS session_id,
    click_count, order_count, pay_count, NULL::DOUBLE AS ratio
FROM {top_categories}
UNION ALL
SELECT 'top10_session_per_top10_cid', cid::VARCHAR, session_id, click_count, NULL, NULL, NULL
FROM {top_sessions_per_category}
UNION ALL
SELECT 'page_convert_ratio', page_jump, NULL, NULL, NULL, NULL, ratio
FROM {page_conversion}
