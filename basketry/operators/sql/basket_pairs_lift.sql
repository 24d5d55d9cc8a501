WITH sold AS (SELECT DISTINCT order_id, product_id FROM fact_order_items),
held AS (SELECT product_id, count(*) AS baskets FROM sold GROUP BY product_id),
total AS (SELECT count(DISTINCT order_id) AS n FROM sold)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders,
       count(*)::DOUBLE / any_value(n) AS support,
       count(*)::DOUBLE * any_value(n) / (any_value(x.baskets)::DOUBLE * any_value(y.baskets)) AS lift
FROM sold a
JOIN sold b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN held x ON x.product_id = a.product_id
JOIN held y ON y.product_id = b.product_id
CROSS JOIN total
GROUP BY ALL
HAVING count(*) >= 2
