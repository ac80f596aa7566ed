WITH searches AS (
    SELECT DISTINCT session_id, sec,
        array_to_string(regexp_extract_all(lower(search_keyword), '[^ ]+'), ' ') AS keyword
    FROM session_actions
    WHERE keyword <> ''
), credits AS (
    SELECT s.session_id, s.sec, s.keyword, count(*) AS clicks
    FROM (SELECT * FROM session_actions WHERE click_product_id > 0) c
    ASOF JOIN (SELECT session_id, sec, min(keyword) AS keyword FROM searches GROUP BY ALL) s
      ON c.session_id = s.session_id AND c.sec > s.sec
    WHERE c.sec - s.sec <= 1800
    GROUP BY ALL
)
SELECT keyword, count(*) AS search_count, count(clicks) AS clicked_searches,
    coalesce(sum(clicks), 0)::BIGINT AS click_count, count(clicks) / count(*) AS click_rate
FROM searches LEFT JOIN credits USING (session_id, sec, keyword)
GROUP BY keyword
