SELECT log_partition, log_offset, status, epoch_ms(ms) AS event_time, area, city, uid, ads_id
FROM ad_records
