SELECT *, event_time::DATE AS click_date FROM {ad_log_ingest}
