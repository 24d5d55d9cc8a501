WITH c AS (SELECT DISTINCT * FROM dim_customers),
     o AS (SELECT DISTINCT * FROM fact_orders WHERE order_date < TIMESTAMP '2026-01-01 00:00:00'),
     l AS (SELECT DISTINCT * FROM fact_order_items),
     s AS (SELECT order_id, SUM(COALESCE(quantity, 1) * unit_price - COALESCE(discount_amount, 0)) AS net FROM l GROUP BY order_id),
     h AS (SELECT o.customer_id, MAX(o.order_date) AS last_order, COUNT(DISTINCT o.order_id) AS frequency,
                  COALESCE(SUM(s.net), 0) AS monetary
           FROM o LEFT JOIN s ON o.order_id = s.order_id GROUP BY o.customer_id)
SELECT c.customer_id, c.age, c.region, c.acquisition_channel,
       CAST(COALESCE(floor((epoch(TIMESTAMP '2026-01-01 00:00:00') - epoch(h.last_order)) / 86400), 365) AS BIGINT) AS recency,
       CAST(COALESCE(h.frequency, 0) AS BIGINT) AS frequency,
       CAST(COALESCE(h.monetary, 0) AS DECIMAL(38,2)) AS monetary
FROM c LEFT JOIN h ON c.customer_id = h.customer_id
