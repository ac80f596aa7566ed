SELECT ads_id, user_id IS NOT NULL AS known, age_band, gender, count(*) AS click_count
FROM ad_clicks LEFT JOIN user_profiles ON user_id = uid
GROUP BY ALL
