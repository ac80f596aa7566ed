WITH combined AS (
    SELECT struct_pack(date, professional, extend_info) AS cell, user_id, city_name
    FROM user_visit_action
    JOIN user_info USING (user_id)
    JOIN product_info ON product_id = click_product_id
    JOIN city_info USING (city_id)
    WHERE click_product_id > 0
), named AS (
    SELECT cell, city_name, count(*) AS n FROM combined GROUP BY ALL
), placed AS (
    SELECT *, sum(n) OVER (PARTITION BY cell)::BIGINT AS click_count,
        CASE WHEN city_name IS NULL THEN 3 ELSE least(3, row_number() OVER (
            PARTITION BY cell ORDER BY city_name IS NULL, n DESC, city_name
        )) END AS place
    FROM named
), entries AS (
    SELECT cell, click_count, place, city_name, n FROM placed WHERE place < 3
    UNION ALL
    SELECT cell, click_count, 3, '其他', coalesce(sum(n) FILTER (place = 3), 0)
    FROM placed
    GROUP BY cell, click_count
)
SELECT cell.date, cell.professional, cell.extend_info, click_count, any_value(users) AS user_count,
    string_agg(
        printf('%s点击数：%d,占比：%.1f%%',
               city_name, n::BIGINT, floor(n * 1000 / click_count + 0.5) / 10),
        ',' ORDER BY place
    ) AS city_remark
FROM entries
JOIN (SELECT cell AS other, count(DISTINCT user_id) AS users FROM combined GROUP BY cell)
    ON cell IS NOT DISTINCT FROM other
GROUP BY cell, click_count
