SELECT a.* FROM user_visit_action a JOIN user_info USING (user_id)
