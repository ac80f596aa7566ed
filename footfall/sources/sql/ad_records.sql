-- Every record of the ad log with its status and, where that is ok, its click.
WITH split AS (
    SELECT *, string_split(value, ' ') AS f FROM ads_log
), typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN try_cast(f[1] AS BIGINT) END AS n1,
        CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN try_cast(f[4] AS BIGINT) END AS n4,
        CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN try_cast(f[5] AS BIGINT) END AS n5
    FROM split
), judged AS (
    SELECT *,
        CASE WHEN value IS NULL OR len(f) < 5 THEN 'short'
             WHEN n1 IS NULL OR n4 IS NULL OR n5 IS NULL THEN 'number'
             WHEN n1 < 0 OR n1 >= epoch_ms(TIMESTAMP '2100-01-01') THEN 'time'
             ELSE 'ok' END AS status
    FROM typed
)
SELECT log_partition, log_offset, epoch_us(arrived_at) AS arrived_us, status,
    CASE WHEN status = 'ok' THEN n1 END AS ms,
    CASE WHEN status = 'ok' THEN f[2] END AS area,
    CASE WHEN status = 'ok' THEN f[3] END AS city,
    CASE WHEN status = 'ok' THEN n4 END AS uid,
    CASE WHEN status = 'ok' THEN n5 END AS ads_id
FROM judged
