WITH c AS (SELECT DISTINCT * FROM dim_customers),
     o AS (SELECT DISTINCT * FROM fact_orders),
     l AS (SELECT DISTINCT * FROM fact_order_items),
     j AS (SELECT c.region, c.acquisition_channel, c.customer_id, o.order_id,
                  COALESCE(l.quantity, 1) * l.unit_price - COALESCE(l.discount_amount, 0) AS net
           FROM c JOIN o ON c.customer_id = o.customer_id JOIN l ON o.order_id = l.order_id)
SELECT region, acquisition_channel,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(SUM(net) AS DECIMAL(38,2)) AS net_revenue,
       CAST(SUM(net) AS DOUBLE) / COUNT(DISTINCT customer_id) AS revenue_per_customer
FROM j GROUP BY region, acquisition_channel
