WITH placed AS (
    SELECT page_id, lag(sec) OVER visit IS NULL AS enters, lead(sec) OVER visit - sec AS dwell
    FROM session_actions
    WINDOW visit AS (PARTITION BY session_id ORDER BY sec, page_id)
)
SELECT page_id, count(*) AS views,
    count(*) FILTER (enters) AS entries,
    count(*) FILTER (dwell IS NULL) AS exits,
    count(*) FILTER (enters AND dwell IS NULL) AS bounces,
    avg(dwell) FILTER (dwell <= 1800) AS mean_dwell_seconds
FROM placed
GROUP BY page_id
