SELECT log_partition, log_offset, event_time, area, city, uid, ads_id
FROM ad_clicks
QUALIFY row_number() OVER (
    PARTITION BY ms, area, city, uid, ads_id ORDER BY arrived_us, log_partition, log_offset
) = 1
