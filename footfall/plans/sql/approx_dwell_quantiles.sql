WITH dwells AS (
    SELECT page_id, lead(sec) OVER (PARTITION BY session_id ORDER BY sec, page_id) - sec AS dwell
    FROM session_actions
    QUALIFY dwell IS NOT NULL
), sorted AS (
    SELECT page_id, count(*) AS n, list(dwell ORDER BY dwell) AS rising FROM dwells GROUP BY page_id
)
SELECT page_id, n AS dwell_count, rising[(50 * n + 99) // 100] AS p50,
    rising[(90 * n + 99) // 100] AS p90, rising[(99 * n + 99) // 100] AS p99
FROM sorted
