WITH o AS (SELECT DISTINCT * FROM fact_orders),
     l AS (SELECT DISTINCT * FROM fact_order_items),
     m AS (
       SELECT strftime(o.order_date, '%Y-%m') AS sales_month,
              SUM(COALESCE(l.quantity, 1) * l.unit_price - COALESCE(l.discount_amount, 0)) AS net_sales
       FROM o JOIN l ON o.order_id = l.order_id
       GROUP BY 1),
     p AS (SELECT sales_month, net_sales, LAG(net_sales) OVER (ORDER BY sales_month) AS prev FROM m)
SELECT sales_month,
       CAST(ROUND(net_sales, 2) AS DECIMAL(38,2)) AS current_month_sales,
       CAST(ROUND(prev, 2) AS DECIMAL(38,2)) AS previous_month_sales,
       CAST(ROUND(100 * (net_sales - prev) / NULLIF(prev, 0), 2) AS DECIMAL(38,2)) AS mom_growth_pct
FROM p
