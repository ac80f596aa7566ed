WITH RECURSIVE seen AS (
    SELECT DISTINCT session_id, user_id FROM user_visit_action
), links AS (
    SELECT DISTINCT x.user_id AS a, y.user_id AS b FROM seen x JOIN seen y USING (session_id)
), reach AS (
    SELECT user_id, user_id AS other FROM seen
    UNION
    SELECT user_id, b FROM reach JOIN links ON a = other
)
SELECT user_id, min(other) AS identity_id, count(*) AS identity_size FROM reach GROUP BY user_id
