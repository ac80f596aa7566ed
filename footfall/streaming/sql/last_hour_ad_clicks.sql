WITH minutes AS (
    SELECT ads_id, strftime(event_time, '%H:%M') AS label, count(*) AS n
    FROM ad_clicks
    WHERE arrived_us // 10000000 > (SELECT max(arrived_us) // 10000000 - 360 FROM ad_clicks)
    GROUP BY ALL
)
SELECT ads_id,
    '{' || string_agg('"' || label || '":' || n, ',' ORDER BY label) || '}' AS minute_counts,
    sum(n)::BIGINT AS click_count
FROM minutes
GROUP BY ads_id
