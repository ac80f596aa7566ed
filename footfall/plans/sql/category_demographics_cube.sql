SELECT click_category_id AS category_id, grouping(age_band, gender, professional)::INT AS rolled_up,
    age_band, gender, professional, count(*) AS click_count, count(DISTINCT user_id) AS user_count
FROM user_visit_action JOIN user_profiles USING (user_id)
WHERE click_category_id <> -1
GROUP BY click_category_id, CUBE (age_band, gender, professional)
