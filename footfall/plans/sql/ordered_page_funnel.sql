WITH RECURSIVE reached AS (
    SELECT session_id, 1 AS step, min(sec) AS sec FROM session_actions WHERE page_id = 1 GROUP BY 1
    UNION ALL
    SELECT r.session_id, r.step + 1, min(a.sec)
    FROM reached r JOIN session_actions a
      ON a.session_id = r.session_id AND a.page_id = r.step + 1 AND a.sec > r.sec
    WHERE r.step < 7
    GROUP BY 1, 2
)
SELECT step::INT AS step_number, step AS page_id, count(session_id) AS session_count,
    count(session_id) / nullif(lag(count(session_id)) OVER (ORDER BY step), 0) AS step_rate
FROM range(1, 8) flow(step) LEFT JOIN reached USING (step)
GROUP BY step
