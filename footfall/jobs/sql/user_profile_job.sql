WITH listed AS (
    SELECT user_id, true AS is_listed, min(age) AS age, min(gender) AS gender FROM user_info GROUP BY 1
), activity AS (
    SELECT user_id, max(ts) AS last_seen, count(DISTINCT action_date) AS days,
        count(order_category_ids) AS placed
    FROM timed_actions GROUP BY 1
), cities AS (
    SELECT user_id, first(city_id ORDER BY n DESC, city_id) AS home_city_id
    FROM (SELECT user_id, city_id, count(*) AS n FROM timed_actions GROUP BY ALL) GROUP BY 1
), categories AS (
    SELECT user_id, list(id ORDER BY n DESC, id)[:3] AS ids
    FROM (SELECT user_id, click_category_id AS id, count(*) AS n FROM timed_actions GROUP BY ALL)
    WHERE id <> -1 GROUP BY 1
), ads AS (
    SELECT uid AS user_id, sum(n)::BIGINT AS clicks, first(ads_id ORDER BY n DESC, ads_id) AS top_ads_id
    FROM (SELECT uid, ads_id, count(*) AS n FROM ad_clicks GROUP BY ALL) GROUP BY 1
)
SELECT user_id, is_listed IS TRUE AS known, age, gender, last_seen, coalesce(days, 0) AS active_days,
    coalesce(placed, 0) AS order_count, home_city_id, coalesce(ids, []) AS top_category_ids,
    coalesce(clicks, 0) AS ad_click_count, top_ads_id,
    user_id::VARCHAR IN (SELECT uid FROM {ad_blacklist}) AS banned
FROM listed
FULL JOIN activity USING (user_id)
FULL JOIN ads USING (user_id)
LEFT JOIN cities USING (user_id)
LEFT JOIN categories USING (user_id)
