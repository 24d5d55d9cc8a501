WITH o AS (SELECT DISTINCT * FROM fact_orders),
     l AS (SELECT DISTINCT * FROM fact_order_items),
     s AS (SELECT order_id, COUNT(*) AS n,
                  SUM(COALESCE(quantity, 1) * unit_price - COALESCE(discount_amount, 0)) AS net
           FROM l GROUP BY order_id)
SELECT o.order_id, o.customer_id, o.order_date,
       CAST(COALESCE(s.n, 0) AS BIGINT) AS line_count,
       CAST(COALESCE(s.net, 0) AS DECIMAL(38,2)) AS order_spend
FROM o LEFT JOIN s ON o.order_id = s.order_id
