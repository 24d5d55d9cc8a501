WITH l AS (SELECT DISTINCT * FROM fact_order_items),
     s AS (SELECT order_id, SUM(COALESCE(quantity, 1) * unit_price - COALESCE(discount_amount, 0)) AS net FROM l GROUP BY order_id),
     o AS (SELECT DISTINCT order_id, customer_id, order_date, promotion_id FROM fact_orders),
     c AS (SELECT DISTINCT customer_id, acquisition_channel FROM dim_customers),
     v AS (SELECT promotion_id, date_trunc('month', order_date) AS m, acquisition_channel AS ch, CAST(COALESCE(net, 0) AS DOUBLE) AS v,
                  ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) = 1 AS f
           FROM o JOIN c USING (customer_id) LEFT JOIN s USING (order_id)),
     b AS (SELECT m, ch, f, AVG(v) AS base FROM v WHERE promotion_id = 1 GROUP BY ALL),
     d AS (SELECT promotion_id, v - base AS d FROM v LEFT JOIN b USING (m, ch, f) WHERE promotion_id <> 1)
SELECT promotion_id, COUNT(*) AS orders, COUNT(d) AS matched_orders, AVG(d) AS effect, stddev_pop(d) / sqrt(NULLIF(COUNT(d), 0)) AS std_error
FROM d GROUP BY promotion_id
