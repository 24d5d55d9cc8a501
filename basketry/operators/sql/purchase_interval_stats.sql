WITH o AS (SELECT DISTINCT * FROM fact_orders),
     g AS (SELECT customer_id, order_date,
                  LAG(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS prev
           FROM o)
SELECT customer_id, CAST(COUNT(*) AS BIGINT) AS gap_count,
       AVG(CAST(order_date AS DATE) - CAST(prev AS DATE)) AS avg_calendar_days,
       AVG((epoch(order_date) - epoch(prev)) / 86400.0) AS avg_elapsed_days
FROM g WHERE prev IS NOT NULL
GROUP BY customer_id
