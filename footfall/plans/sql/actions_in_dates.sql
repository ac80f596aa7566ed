SELECT * FROM user_visit_action WHERE date BETWEEN '2018-11-01' AND '2018-12-28'
