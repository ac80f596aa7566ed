SELECT * FROM {filtered_actions} WHERE page_id BETWEEN 1 AND 7
