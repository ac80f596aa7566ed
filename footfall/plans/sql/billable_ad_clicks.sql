WITH judged AS (
    SELECT *, peak > 100 OR uid::VARCHAR IN (SELECT uid FROM prior_bans) AS banned
    FROM ad_clicks JOIN {user_peaks} USING (uid)
)
SELECT click_date, ads_id, count(*) AS click_count,
    count(*) FILTER (banned) AS banned_count,
    count(*) FILTER (NOT banned) AS billable_count,
    count(DISTINCT uid) FILTER (banned) AS banned_users
FROM judged
GROUP BY ALL
