-- Every action with its time (null unless valid), its kind and the categories it counts for.
SELECT *,
    CASE WHEN strftime(try_strptime(action_time, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
              = action_time AND length(action_time) = 19 AND action_time >= '0001'
         THEN try_strptime(action_time, '%Y-%m-%d %H:%M:%S') END AS ts,
    CASE WHEN click_category_id <> -1 THEN 'click'
         WHEN order_category_ids IS NOT NULL THEN 'order'
         WHEN pay_category_ids IS NOT NULL THEN 'pay'
         WHEN search_keyword IS NOT NULL THEN 'search'
         ELSE 'view' END AS kind,
    CASE WHEN click_category_id <> -1 THEN [click_category_id::VARCHAR]
         ELSE regexp_extract_all(coalesce(order_category_ids, pay_category_ids), '[^,]+')
         END AS cids
FROM user_visit_action
