WITH l AS (SELECT DISTINCT * FROM fact_order_items),
     p AS (SELECT DISTINCT * FROM dim_products),
     s AS (
       SELECT p.category, p.product_name,
              SUM(COALESCE(l.quantity, 1)) AS units,
              SUM(COALESCE(l.quantity, 1) * l.unit_price - COALESCE(l.discount_amount, 0)) AS revenue
       FROM l JOIN p ON l.product_id = p.product_id
       GROUP BY p.category, p.product_name),
     r AS (SELECT *, DENSE_RANK() OVER (PARTITION BY category ORDER BY units DESC) AS sales_rank FROM s)
SELECT category, product_name, CAST(units AS BIGINT) AS total_units_sold,
       CAST(ROUND(revenue, 2) AS DECIMAL(38,2)) AS total_revenue, CAST(sales_rank AS INTEGER) AS sales_rank
FROM r WHERE sales_rank <= 3
