WITH counts AS (
    SELECT week_start,
        array_to_string(regexp_extract_all(lower(search_keyword), '[^ ]+'), ' ') AS keyword,
        count(DISTINCT user_id) AS user_count, count(*) AS search_count
    FROM timed_actions
    GROUP BY ALL
)
SELECT week_start,
    row_number() OVER (
        PARTITION BY week_start ORDER BY user_count DESC, search_count DESC, keyword
    )::INT AS place,
    keyword, user_count, search_count
FROM counts
WHERE keyword <> ''
QUALIFY place <= 10
