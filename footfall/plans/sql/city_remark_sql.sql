WITH named AS (
    SELECT click_category_id AS category_id, city_name, count(*) AS n
    FROM user_visit_action JOIN city_info USING (city_id)
    WHERE click_category_id <> -1
    GROUP BY ALL
), placed AS (
    SELECT *, sum(n) OVER (PARTITION BY category_id)::BIGINT AS click_count,
        CASE WHEN city_name IS NULL THEN 3 ELSE least(3, row_number() OVER (
            PARTITION BY category_id ORDER BY city_name IS NULL, n DESC, city_name
        )) END AS place
    FROM named
), entries AS (
    SELECT category_id, click_count, place, city_name, n FROM placed WHERE place < 3
    UNION ALL
    SELECT category_id, click_count, 3, '其他', coalesce(sum(n) FILTER (place = 3), 0)
    FROM placed
    GROUP BY category_id, click_count
)
SELECT category_id, click_count,
    string_agg(
        printf('%s点击数：%d,占比：%.1f%%',
               city_name, n::BIGINT, floor(n * 1000 / click_count + 0.5) / 10),
        ',' ORDER BY place
    ) AS city_remark
FROM entries
GROUP BY category_id, click_count
