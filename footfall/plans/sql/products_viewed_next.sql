WITH counts AS (
    SELECT source, target, count(DISTINCT session_id) AS session_count
    FROM {product_moves}
    GROUP BY ALL
)
SELECT source AS product_id,
    row_number() OVER (PARTITION BY source ORDER BY session_count DESC, target)::INT AS place,
    target AS next_product_id, session_count,
    session_count / sum(session_count) OVER (PARTITION BY source) AS share
FROM counts
QUALIFY place <= 5
