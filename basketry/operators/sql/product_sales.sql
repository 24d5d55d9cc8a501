WITH l AS (SELECT DISTINCT * FROM fact_order_items),
     p AS (SELECT DISTINCT * FROM dim_products)
SELECT p.category, p.product_name,
       CAST(SUM(COALESCE(l.quantity, 1)) AS BIGINT) AS total_units_sold,
       CAST(SUM(COALESCE(l.quantity, 1) * l.unit_price - COALESCE(l.discount_amount, 0)) AS DECIMAL(38,2)) AS total_revenue
FROM l JOIN p ON l.product_id = p.product_id
GROUP BY p.category, p.product_name
