SELECT session_id, ts AS order_time, min(user_id) AS user_id, count(*) AS order_count
FROM session_actions o
WHERE order_category_ids IS NOT NULL
  AND sec + 1800 < (SELECT max(sec) FROM session_actions)
  AND NOT EXISTS (
      SELECT 1 FROM session_actions p
      WHERE p.session_id = o.session_id AND p.pay_category_ids IS NOT NULL
        AND p.sec BETWEEN o.sec AND o.sec + 1800
  )
GROUP BY session_id, ts
