SELECT user_id, session_id, action_time, kind, unnest(cids) AS cid FROM selected_actions
