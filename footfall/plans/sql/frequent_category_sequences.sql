WITH RECURSIVE clicks AS (
    SELECT DISTINCT session_id, sec, click_category_id AS id
    FROM session_actions
    WHERE kind = 'click'
), matched AS (
    SELECT session_id, []::BIGINT[] AS path, min(sec) - 1 AS sec, count(*) OVER () AS total
    FROM clicks
    GROUP BY session_id
    UNION ALL
    SELECT m.session_id, list_append(path, id), min(c.sec), total
    FROM matched m JOIN clicks c ON c.session_id = m.session_id AND c.sec > m.sec
    WHERE len(path) < 4
    GROUP BY m.session_id, path, id, total
    QUALIFY 200 * count(*) OVER (PARTITION BY path, id) >= greatest(2000, total)
)
SELECT array_to_string(path, '>') AS category_path, len(path)::INT AS path_length,
    count(*) AS session_count
FROM matched
WHERE len(path) >= 2
GROUP BY path
