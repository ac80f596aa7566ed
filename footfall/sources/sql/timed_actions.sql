-- The actions with a valid time.
SELECT *, epoch(ts)::BIGINT AS sec, ts::DATE AS action_date,
    date_trunc('week', ts)::DATE AS week_start
FROM actions
WHERE ts IS NOT NULL
