-- Every order paired with each ad click of its user in the 24 hours up to it.
SELECT order_id, uid, ads_id, sec * 1000 - ms AS delay_ms
FROM (
    SELECT row_number() OVER () AS order_id, user_id, sec
    FROM timed_actions
    WHERE order_category_ids IS NOT NULL
) JOIN ad_clicks ON uid = user_id AND ms BETWEEN sec * 1000 - 86400000 AND sec * 1000
