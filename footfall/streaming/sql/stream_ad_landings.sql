SELECT ads_id, count(*) AS click_count, count(*) FILTER (action_ms - ms <= 300000) AS landed_count,
    landed_count / click_count AS landing_rate
FROM ad_clicks
ASOF LEFT JOIN (SELECT user_id, sec * 1000 AS action_ms FROM timed_actions)
  ON uid = user_id AND ms <= action_ms
GROUP BY ads_id
