WITH counts AS (
    SELECT condition_id, cid,
        count(*) FILTER (kind = 'click') AS click_count,
        count(*) FILTER (kind = 'order') AS order_count,
        count(*) FILTER (kind = 'pay') AS pay_count
    FROM (SELECT condition_id, kind, unnest(cids) AS cid FROM condition_actions)
    GROUP BY ALL
)
SELECT condition_id,
    row_number() OVER (
        PARTITION BY condition_id ORDER BY click_count DESC, order_count DESC, pay_count DESC, cid
    )::INT AS place,
    cid, click_count, order_count, pay_count
FROM counts
QUALIFY place <= 10
