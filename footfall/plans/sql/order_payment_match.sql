WITH lists AS (
    SELECT user_id, ts, sec, 'order' AS stage, order_product_ids AS ids FROM timed_actions
    UNION ALL SELECT user_id, ts, sec, 'pay', pay_product_ids FROM timed_actions
), baskets AS (
    SELECT user_id, ts, sec, stage,
        array_to_string(list_sort(list_distinct(regexp_extract_all(ids, '[^,]+'))), ',') AS basket
    FROM lists
    WHERE basket <> ''
)
SELECT o.user_id, o.ts AS order_time, o.basket, min(p.ts) AS pay_time,
    min(p.sec - o.sec) AS seconds_to_pay
FROM (SELECT * FROM baskets WHERE stage = 'order') o
LEFT JOIN (SELECT * FROM baskets WHERE stage = 'pay') p
  ON p.user_id = o.user_id AND p.basket = o.basket AND p.sec BETWEEN o.sec AND o.sec + 86400
GROUP BY ALL
