WITH RECURSIVE baskets AS (
    SELECT row_number() OVER () AS basket,
        list_distinct(regexp_extract_all(order_category_ids, '[^,]+')) AS ids
    FROM user_visit_action
    WHERE regexp_matches(order_category_ids, '[^,]')
), items AS (
    SELECT basket, unnest(ids) AS id FROM baskets
), held AS (
    SELECT basket, []::VARCHAR[] AS members, count(*) OVER () AS n, count(*) OVER () AS total
    FROM baskets
    UNION ALL
    SELECT basket, list_append(members, id),
        count(*) OVER (PARTITION BY members, id) AS grown, total
    FROM held JOIN items USING (basket)
    WHERE id > coalesce(members[-1], '')
    QUALIFY grown >= 5 AND grown * 500 >= total
), frequent AS (
    SELECT DISTINCT members, n, total FROM held
), rules AS (
    SELECT *, unnest(members) AS consequent FROM frequent WHERE len(members) > 1
)
SELECT array_to_string(a.members, ',') AS antecedent, consequent, r.n AS basket_count,
    r.n / a.n AS confidence, r.n / a.n * r.total / c.n AS lift
FROM rules r
JOIN frequent a ON a.members = [id FOR id IN r.members IF id <> consequent]
JOIN frequent c ON c.members = [consequent]
WHERE 4 * r.n >= a.n
