SELECT action_date, ts AS action_time, user_id, session_id, page_id, kind, search_keyword,
    nullif(click_category_id, -1) AS click_category_id,
    nullif(click_product_id, -1) AS click_product_id,
    regexp_extract_all(order_category_ids, '[^,]+') AS order_category_ids,
    regexp_extract_all(order_product_ids, '[^,]+') AS order_product_ids,
    regexp_extract_all(pay_category_ids, '[^,]+') AS pay_category_ids,
    regexp_extract_all(pay_product_ids, '[^,]+') AS pay_product_ids,
    city_id
FROM (SELECT DISTINCT * FROM timed_actions)
