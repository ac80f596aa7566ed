WITH baskets AS (
    SELECT row_number() OVER () AS basket,
        list_distinct(regexp_extract_all(order_product_ids, '[^,]+')) AS products
    FROM user_visit_action
    WHERE regexp_matches(order_product_ids, '[^,]')
), items AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS held
    FROM (SELECT basket, unnest(products) AS product FROM baskets)
)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS together,
    a.held AS baskets_a, b.held AS baskets_b,
    count(*) * (SELECT count(*) FROM baskets) / (a.held * b.held) AS lift
FROM items a JOIN items b ON a.basket = b.basket AND a.product < b.product
GROUP BY a.product, b.product, a.held, b.held
HAVING count(*) >= 3
