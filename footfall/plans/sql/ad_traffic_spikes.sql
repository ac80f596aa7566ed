WITH hours AS (
    SELECT ads_id, ms // 3600000 AS hour, count(*) AS n, count(DISTINCT uid) AS user_count
    FROM ad_clicks
    GROUP BY ALL
), baselines AS (
    SELECT h.ads_id, h.hour, h.n, h.user_count, coalesce(b.n, 0) AS earlier
    FROM (SELECT *, unnest(range(1, 25)) AS back FROM hours WHERE n >= 10) h
    LEFT JOIN hours b ON b.ads_id = h.ads_id AND b.hour = h.hour - back
)
SELECT ads_id, epoch_ms(hour * 3600000) AS hour_start, n AS click_count, user_count,
    avg(earlier) AS baseline_mean, stddev_pop(earlier) AS baseline_stddev
FROM baselines
GROUP BY ads_id, hour, n, user_count
HAVING 24 * n > sum(earlier)
   AND (24 * n - sum(earlier)) * (24 * n - sum(earlier))
       > 16 * (24 * sum(earlier * earlier) - sum(earlier) * sum(earlier))
