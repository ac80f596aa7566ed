-- The clicks whose user was not banned before their five-second slot of arrival began.
WITH counted AS (
    SELECT *, arrived_us // 5000000 AS slot,
        count(*) OVER (PARTITION BY uid, click_date, ads_id ORDER BY slot) AS so_far
    FROM ad_clicks
    WHERE uid::VARCHAR NOT IN (SELECT uid FROM prior_bans)
)
SELECT * FROM counted
QUALIFY coalesce(max(so_far) OVER (
    PARTITION BY uid ORDER BY slot RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
), 0) <= 100
