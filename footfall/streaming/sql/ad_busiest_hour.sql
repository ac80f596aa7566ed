WITH windows AS (
    SELECT ads_id, ms // 10000 + 1 AS end_pane,
        count(*) OVER (PARTITION BY ads_id ORDER BY ms // 10000 RANGE 359 PRECEDING) AS clicks
    FROM ad_clicks
)
SELECT ads_id, max(clicks) AS peak_clicks,
    epoch_ms(10000 * first(end_pane ORDER BY clicks DESC, end_pane)) AS window_end,
    count(*) AS total_clicks
FROM windows
GROUP BY ads_id
