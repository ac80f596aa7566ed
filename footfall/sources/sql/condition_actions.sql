-- Each usable set of conditions with the pairs of action and user row within its bounds.
SELECT c.*, a.*, u.professional, u.gender
FROM actions a
JOIN user_info u USING (user_id)
JOIN usable_conditions c
  ON (c.start_date IS NULL OR a.date >= c.start_date)
 AND (c.end_date IS NULL OR a.date <= c.end_date)
 AND (c.start_age IS NULL OR u.age >= try_cast(c.start_age AS DOUBLE))
 AND (c.end_age IS NULL OR u.age <= try_cast(c.end_age AS DOUBLE))
