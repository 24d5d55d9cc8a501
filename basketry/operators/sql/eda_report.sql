WITH l AS (SELECT DISTINCT * FROM fact_order_items),
     p AS (SELECT DISTINCT * FROM dim_products),
     per_order AS (SELECT order_id, SUM(COALESCE(quantity, 1)) AS units FROM l GROUP BY order_id)
SELECT
  (SELECT COUNT(*) FROM dim_promotions) AS promotions_rows,
  (SELECT COUNT(*) FROM dim_products) AS products_rows,
  (SELECT COUNT(*) FROM dim_customers) AS customers_rows,
  (SELECT COUNT(*) FROM fact_orders) AS orders_rows,
  (SELECT COUNT(*) FROM fact_order_items) AS order_items_rows,
  (SELECT CAST(COALESCE(SUM(COALESCE(l.quantity, 1) * p.price - COALESCE(l.discount_amount, 0)), 0) AS DECIMAL(38,2))
     FROM l JOIN p ON l.product_id = p.product_id) AS total_net_revenue,
  (SELECT CAST(SUM(units) AS DOUBLE) / COUNT(*) FROM per_order) AS avg_items_per_order
