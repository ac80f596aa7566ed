SELECT coalesce(b.uid, p.uid::VARCHAR) AS uid, b.uid IS NOT NULL AS was_prior,
    coalesce(peak, 0) AS peak_clicks
FROM prior_bans b FULL JOIN {user_peaks} p ON p.uid::VARCHAR = b.uid
WHERE b.uid IS NOT NULL OR peak > 100
