WITH records AS (
    SELECT *, make_timestamp(arrived_us)::DATE AS arrival_date, arrived_us // 1000 - ms AS lag_ms,
        log_offset - 1 - lag(log_offset) OVER (PARTITION BY log_partition ORDER BY log_offset)
            AS gap
    FROM ad_records
)
SELECT log_partition, arrival_date, count(*) AS record_count,
    count(*) FILTER (status <> 'ok') AS unreadable_count,
    coalesce(sum(gap), 0)::BIGINT AS skipped_offsets,
    count(*) FILTER (lag_ms > 60000) AS late_count,
    count(*) FILTER (lag_ms < 0) AS early_count,
    max(lag_ms) AS max_lag_ms
FROM records
GROUP BY ALL
