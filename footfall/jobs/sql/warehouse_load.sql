WITH profiles AS (
    SELECT 'user_visit_action' AS table_name, *
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM user_visit_action)
    UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'user_info', *
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM user_info)
    UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'product_info', *
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM product_info)
    UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'city_info', *
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM city_info)
    UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name,
    CASE WHEN column_name = 'age' THEN 'int'
         WHEN ends_with(column_name, '_id') AND column_name <> 'session_id' THEN 'bigint'
         ELSE 'string' END AS column_type,
    counts[1] AS row_count,
    counts[1] - counts[2] AS null_count,
    counts[3] AS distinct_count
FROM profiles
