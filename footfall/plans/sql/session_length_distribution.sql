WITH sessions AS (
    SELECT max(sec) - min(sec) AS seconds, count(*) AS steps,
        count(order_category_ids) > 0 AS ordered
    FROM session_actions
    GROUP BY session_id
)
SELECT metric,
    CASE WHEN size = 0 THEN 0 ELSE 1::BIGINT << floor(log2(size))::INT END AS bucket_start,
    count(*) AS session_count,
    count(*) / (SELECT count(*) FROM sessions) AS share,
    count(*) FILTER (ordered) AS ordering_sessions
FROM sessions UNPIVOT (size FOR metric IN (seconds, steps))
GROUP BY metric, bucket_start
