WITH o AS (SELECT DISTINCT * FROM fact_orders),
     l AS (SELECT DISTINCT * FROM fact_order_items)
SELECT strftime(o.order_date, '%Y-%m') AS sales_month,
       CAST(SUM(COALESCE(l.quantity, 1) * l.unit_price - COALESCE(l.discount_amount, 0)) AS DECIMAL(38,2)) AS net_sales
FROM o JOIN l ON o.order_id = l.order_id
GROUP BY 1
