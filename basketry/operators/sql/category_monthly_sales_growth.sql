WITH o AS (SELECT DISTINCT * FROM fact_orders),
     l AS (SELECT DISTINCT * FROM fact_order_items),
     p AS (SELECT DISTINCT * FROM dim_products),
     m AS (SELECT p.category, strftime(o.order_date, '%Y-%m') AS sales_month,
                  SUM(COALESCE(l.quantity, 1) * l.unit_price - COALESCE(l.discount_amount, 0)) AS net
           FROM l JOIN o ON l.order_id = o.order_id JOIN p ON l.product_id = p.product_id
           GROUP BY 1, 2),
     g AS (SELECT *, LAG(net) OVER (PARTITION BY category ORDER BY sales_month) AS prev FROM m)
SELECT category, sales_month,
       CAST(ROUND(net, 2) AS DECIMAL(38,2)) AS current_month_sales,
       CAST(ROUND(prev, 2) AS DECIMAL(38,2)) AS previous_month_sales,
       CAST(ROUND(100 * (net - prev) / NULLIF(prev, 0), 2) AS DECIMAL(38,2)) AS mom_growth_pct
FROM g
