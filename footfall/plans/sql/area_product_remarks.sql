WITH named AS (
    SELECT area, click_product_id AS product_id, city_name, count(*) AS n
    FROM user_visit_action JOIN city_info USING (city_id)
    WHERE click_product_id > 0
    GROUP BY ALL
), placed AS (
    SELECT *, sum(n) OVER (PARTITION BY area, product_id)::BIGINT AS clickcount,
        CASE WHEN city_name IS NULL THEN 3 ELSE least(3, row_number() OVER (
            PARTITION BY area, product_id ORDER BY city_name IS NULL, n DESC, city_name
        )) END AS place
    FROM named
), entries AS (
    SELECT area, product_id, clickcount, place, city_name, n FROM placed WHERE place < 3
    UNION ALL
    SELECT area, product_id, clickcount, 3, '其他', coalesce(sum(n) FILTER (place = 3), 0)
    FROM placed
    GROUP BY area, product_id, clickcount
)
SELECT area, product_id, clickcount,
    string_agg(
        printf('%s点击数：%d,占比：%.1f%%',
               city_name, n::BIGINT, floor(n * 1000 / clickcount + 0.5) / 10),
        ',' ORDER BY place
    ) AS city_remark
FROM entries
GROUP BY area, product_id, clickcount
