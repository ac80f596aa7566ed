-- The actions with a valid time and a session.
SELECT * FROM timed_actions WHERE session_id IS NOT NULL
