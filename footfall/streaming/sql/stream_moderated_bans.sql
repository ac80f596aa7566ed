-- An event's moment is twice the slot from which it holds, plus one for a moderator's edit.
WITH clicks AS (
    SELECT uid, arrived_us // 5000000 AS slot,
        count(*) OVER (PARTITION BY uid, ads_id, click_date ORDER BY arrived_us // 5000000) AS reached
    FROM ad_clicks
), changes AS (
    SELECT uid AS member, -(1::BIGINT << 62) AS moment, true AS joins FROM prior_bans
    UNION
    SELECT uid::VARCHAR, 2 * (slot + 1), true FROM clicks WHERE reached > 100
    UNION
    SELECT user_id::VARCHAR,
        2 * (epoch_ms(if(is_fraud, TIMESTAMP '2018-12-28', TIMESTAMP '2019-01-02')) // 5000) + 1,
        is_fraud
    FROM fraud_reviews WHERE is_fraud IS NOT NULL
)
SELECT uid, count(*) FILTER (joins IS NOT TRUE) AS passed_count,
    count(*) FILTER (joins) AS dropped_count,
    uid::VARCHAR IN (SELECT member FROM changes GROUP BY member HAVING arg_max(joins, moment)) AS banned
FROM clicks ASOF LEFT JOIN changes ON uid::VARCHAR = member AND 2 * slot + 1 >= moment
GROUP BY uid
