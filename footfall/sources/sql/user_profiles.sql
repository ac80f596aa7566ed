-- One row per user, with the smallest known value of each attribute.
SELECT user_id,
    CASE WHEN min(age) BETWEEN 1 AND 119 THEN min(age) // 10 * 10 END AS age_band,
    min(gender) AS gender,
    min(professional) AS professional
FROM user_info
GROUP BY user_id
