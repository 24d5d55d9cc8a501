WITH o AS (SELECT DISTINCT * FROM fact_orders),
     g AS (SELECT customer_id, order_date,
                  LAG(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS prev
           FROM o),
     s AS (SELECT customer_id, AVG(CAST(order_date AS DATE) - CAST(prev AS DATE)) AS avg_days_between_orders,
                  CAST(COUNT(*) AS BIGINT) AS total_orders
           FROM g WHERE prev IS NOT NULL GROUP BY customer_id)
SELECT * FROM s ORDER BY total_orders DESC, avg_days_between_orders ASC, customer_id ASC LIMIT 10
