SELECT ads_id,
    '{' || string_agg('"' || minute || '":' || click_count, ',' ORDER BY minute) || '}'
        AS minute_counts,
    sum(click_count)::BIGINT AS click_count
FROM {ad_minute_clicks}
GROUP BY ads_id
