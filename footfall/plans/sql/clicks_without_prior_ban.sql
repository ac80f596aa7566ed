SELECT log_partition, log_offset, event_time, area, city, uid, ads_id
FROM ad_clicks
WHERE uid::VARCHAR NOT IN (SELECT uid FROM prior_bans)
