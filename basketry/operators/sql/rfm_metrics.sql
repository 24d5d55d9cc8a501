WITH o AS (SELECT DISTINCT * FROM fact_orders),
     l AS (SELECT DISTINCT * FROM fact_order_items),
     s AS (SELECT order_id, SUM(COALESCE(quantity, 1) * unit_price - COALESCE(discount_amount, 0)) AS net FROM l GROUP BY order_id),
     ref_time AS (SELECT MAX(order_date) + INTERVAL 1 DAY AS t FROM o)
SELECT o.customer_id,
       CAST(floor((epoch((SELECT t FROM ref_time)) - epoch(MAX(o.order_date))) / 86400) AS BIGINT) AS recency,
       CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS frequency,
       CAST(COALESCE(SUM(s.net), 0) AS DECIMAL(38,2)) AS monetary
FROM o LEFT JOIN s ON o.order_id = s.order_id
GROUP BY o.customer_id
