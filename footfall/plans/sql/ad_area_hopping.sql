WITH marked AS (
    SELECT *, area <> lag(area) OVER path AND ms - lag(ms) OVER path <= 300000 AS hop
    FROM ad_clicks
    WHERE area <> ''
    WINDOW path AS (PARTITION BY uid ORDER BY ms, area)
)
SELECT uid, count(*) FILTER (hop) AS hop_count, count(*) AS click_count,
    count(DISTINCT area) AS area_count, min(event_time) FILTER (hop) AS first_hop_time
FROM marked
GROUP BY uid
HAVING hop_count >= 3
