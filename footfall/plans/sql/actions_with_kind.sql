SELECT * EXCLUDE (ts, cids) FROM actions
