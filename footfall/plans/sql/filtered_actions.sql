SELECT * EXCLUDE (ts, kind, cids) FROM selected_actions
