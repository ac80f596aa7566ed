WITH paused AS (
    SELECT *, (ms - lag(ms) OVER (PARTITION BY uid ORDER BY ms) > 300000) IS TRUE AS opens
    FROM ad_clicks
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY uid ORDER BY ms) AS run FROM paused
)
SELECT uid, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS click_count,
    count(DISTINCT ads_id) AS ad_count
FROM numbered
GROUP BY uid, run
HAVING click_count >= 5
