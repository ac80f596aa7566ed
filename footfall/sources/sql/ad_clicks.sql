-- The readable records of the ad log.
SELECT *, epoch_ms(ms) AS event_time, epoch_ms(ms)::DATE AS click_date
FROM ad_records
WHERE status = 'ok'
