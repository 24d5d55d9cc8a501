WITH b AS (SELECT DISTINCT o.customer_id, l.product_id FROM fact_orders o JOIN fact_order_items l USING (order_id)
           WHERE l.product_id IN (SELECT product_id FROM dim_products)),
     n AS (SELECT product_id, COUNT(*) AS n FROM b GROUP BY product_id),
     s AS (SELECT x.product_id AS p, y.product_id AS q, COUNT(*) / sqrt(CAST(any_value(m.n) AS DOUBLE) * any_value(k.n)) AS s
           FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.product_id <> y.product_id
           JOIN n m ON m.product_id = x.product_id JOIN n k ON k.product_id = y.product_id
           GROUP BY x.product_id, y.product_id),
     c AS (SELECT b.customer_id, s.p, round(SUM(s.s), 6) AS score FROM b JOIN s ON s.q = b.product_id
           GROUP BY b.customer_id, s.p),
     r AS (SELECT c.*, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY score DESC, p) AS rank
           FROM c ANTI JOIN b ON b.customer_id = c.customer_id AND b.product_id = c.p WHERE score > 0)
SELECT customer_id, CAST(rank AS INTEGER) AS rank, p AS product_id, score FROM r WHERE rank <= 5
