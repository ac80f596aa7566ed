-- The actions that the standing reports cover, once per matching user row.
SELECT a.*
FROM actions a JOIN user_info u USING (user_id)
WHERE a.date BETWEEN '2018-11-01' AND '2018-12-28' AND u.age BETWEEN 20 AND 50
