-- Each user's clicks, and their most on one ad in one day.
SELECT uid, max(n) AS peak, sum(n)::BIGINT AS clicks
FROM (SELECT uid, count(*) AS n FROM ad_clicks GROUP BY uid, click_date, ads_id)
GROUP BY uid
