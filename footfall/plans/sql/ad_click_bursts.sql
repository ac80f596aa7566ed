WITH rated AS (
    SELECT uid, event_time,
        count(*) OVER (PARTITION BY uid ORDER BY ms RANGE 59999 PRECEDING) AS rate
    FROM ad_clicks
)
SELECT uid, max(rate) AS peak_rate, first(event_time ORDER BY rate DESC, event_time) AS peak_time,
    count(*) AS fast_clicks, max(peak) > 100 AS over_daily_limit
FROM rated JOIN {user_peaks} USING (uid)
WHERE rate > 10
GROUP BY uid
