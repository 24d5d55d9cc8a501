WITH o AS (SELECT DISTINCT * FROM fact_orders),
     r AS (SELECT customer_id, order_date,
                  ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS n
           FROM o),
     b AS (SELECT customer_id,
                  MAX(order_date) FILTER (WHERE n = 1) AS first_order,
                  MAX(order_date) FILTER (WHERE n = 2) AS second_order
           FROM r GROUP BY customer_id),
     w AS (SELECT * FROM (VALUES (30), (60), (90)) t(window_days))
SELECT strftime(b.first_order, '%Y-%m') AS cohort_month, CAST(w.window_days AS INTEGER) AS window_days,
       CAST(COUNT(*) AS BIGINT) AS new_buyers,
       CAST(COUNT(*) FILTER (WHERE epoch(b.second_order) - epoch(b.first_order) <= w.window_days * 86400) AS BIGINT) AS repeat_buyers,
       CASE WHEN MIN(date_trunc('month', b.first_order)) + INTERVAL 1 MONTH + to_days(MIN(w.window_days)) <= (SELECT MAX(order_date) FROM o)
            THEN COUNT(*) FILTER (WHERE epoch(b.second_order) - epoch(b.first_order) <= w.window_days * 86400) / COUNT(*)
       END AS repeat_rate
FROM b CROSS JOIN w
GROUP BY 1, 2
