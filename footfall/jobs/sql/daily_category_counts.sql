SELECT action_date, cid,
    count(*) FILTER (kind = 'click') AS click_count,
    count(*) FILTER (kind = 'order') AS order_count,
    count(*) FILTER (kind = 'pay') AS pay_count
FROM (SELECT action_date, kind, unnest(cids) AS cid FROM timed_actions)
GROUP BY ALL
