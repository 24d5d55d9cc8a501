WITH o AS (SELECT DISTINCT * FROM fact_orders),
     l AS (SELECT DISTINCT * FROM fact_order_items),
     s AS (SELECT order_id, SUM(COALESCE(quantity, 1) * unit_price - COALESCE(discount_amount, 0)) AS net FROM l GROUP BY order_id),
     ref_time AS (SELECT MAX(order_date) + INTERVAL 1 DAY AS t FROM o),
     r AS (SELECT o.customer_id,
                  CAST(floor((epoch((SELECT t FROM ref_time)) - epoch(MAX(o.order_date))) / 86400) AS DOUBLE) AS recency,
                  CAST(COUNT(DISTINCT o.order_id) AS DOUBLE) AS frequency,
                  CAST(COALESCE(SUM(s.net), 0) AS DOUBLE) AS monetary
           FROM o LEFT JOIN s ON o.order_id = s.order_id
           WHERE o.customer_id IN (SELECT customer_id FROM dim_customers)
           GROUP BY o.customer_id),
     st AS (SELECT AVG(recency) mr, stddev_pop(recency) sr, AVG(frequency) mf, stddev_pop(frequency) sf,
                   AVG(monetary) mm, stddev_pop(monetary) sm FROM r)
SELECT customer_id,
       CASE WHEN sr = 0 THEN 0.0 ELSE (recency - mr) / sr END AS recency_z,
       CASE WHEN sf = 0 THEN 0.0 ELSE (frequency - mf) / sf END AS frequency_z,
       CASE WHEN sm = 0 THEN 0.0 ELSE (monetary - mm) / sm END AS monetary_z
FROM r, st
