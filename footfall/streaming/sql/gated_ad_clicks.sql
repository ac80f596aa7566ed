SELECT log_partition, log_offset, event_time, area, city, uid, ads_id FROM {passing_clicks}
