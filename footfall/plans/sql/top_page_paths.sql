WITH changes AS (
    SELECT session_id, sec, page_id
    FROM session_actions
    WINDOW visit AS (PARTITION BY session_id ORDER BY sec, page_id)
    QUALIFY page_id IS DISTINCT FROM lag(page_id) OVER visit
), stretches AS (
    SELECT session_id, list(page_id) OVER (
        PARTITION BY session_id ORDER BY sec, page_id ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS pages
    FROM changes
), counts AS (
    SELECT path_length, array_to_string(pages[1:path_length], '-') AS page_path,
        count(DISTINCT session_id) AS session_count, count(*) AS occurrences
    FROM (SELECT *, unnest([3, 4, 5]) AS path_length FROM stretches)
    WHERE len(pages) >= path_length
    GROUP BY ALL
)
SELECT path_length,
    row_number() OVER (
        PARTITION BY path_length ORDER BY session_count DESC, occurrences DESC, page_path
    )::INT AS place,
    page_path, session_count, occurrences
FROM counts
QUALIFY place <= 20
