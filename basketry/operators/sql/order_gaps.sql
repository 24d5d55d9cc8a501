WITH o AS (SELECT DISTINCT * FROM fact_orders),
     g AS (SELECT order_id, customer_id, order_date,
                  LAG(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS prev_order_date
           FROM o)
SELECT order_id, customer_id, order_date, prev_order_date,
       CAST(CAST(order_date AS DATE) - CAST(prev_order_date AS DATE) AS INTEGER) AS calendar_days,
       (epoch(order_date) - epoch(prev_order_date)) / 86400.0 AS elapsed_days,
       CAST(floor((epoch(order_date) - epoch(prev_order_date)) / 86400.0) AS BIGINT) AS whole_days
FROM g
