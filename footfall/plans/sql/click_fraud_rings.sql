WITH RECURSIVE beats AS (
    SELECT DISTINCT ads_id, ms // 1000 AS sec, uid FROM ad_clicks
), links AS (
    SELECT x.uid AS a, y.uid AS b
    FROM beats x JOIN beats y USING (ads_id, sec)
    WHERE x.uid <> y.uid
    GROUP BY ALL
    HAVING count(*) >= 5
), reach AS (
    SELECT a AS uid, a AS other FROM links
    UNION
    SELECT uid, b FROM reach JOIN links ON a = other
)
SELECT uid, min(other) AS ring_id, count(*) AS ring_size,
    (SELECT count(*) FROM links WHERE a = uid) AS link_count
FROM reach
GROUP BY uid
HAVING count(*) >= 3
