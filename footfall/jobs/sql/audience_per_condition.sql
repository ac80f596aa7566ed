WITH met AS (
    SELECT condition_id, user_id, session_id
    FROM condition_actions
    WHERE (professionals IS NULL OR list_contains(professionals, professional))
      AND (genders IS NULL OR list_contains(genders, gender))
      AND (cities IS NULL OR list_contains(cities, city_id::VARCHAR))
      AND (keywords IS NULL OR list_contains(keywords, search_keyword))
      AND (categories IS NULL OR list_contains(categories, click_category_id::VARCHAR))
)
SELECT condition_id, count(user_id) AS action_count, count(DISTINCT user_id) AS user_count,
    count(DISTINCT session_id) AS session_count
FROM usable_conditions LEFT JOIN met USING (condition_id)
GROUP BY condition_id
