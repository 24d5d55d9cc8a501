WITH c AS (SELECT DISTINCT * FROM dim_customers),
     o AS (SELECT DISTINCT * FROM fact_orders),
     l AS (SELECT DISTINCT order_item_id, order_id, product_id, COALESCE(quantity, 1) AS quantity, unit_price,
                  COALESCE(discount_amount, 0) AS discount_amount FROM fact_order_items),
     n AS (SELECT o.order_id, o.customer_id, strftime(o.order_date, '%Y-%m') AS order_month,
                  SUM(l.quantity * l.unit_price - l.discount_amount) AS net
           FROM o JOIN l ON o.order_id = l.order_id GROUP BY 1, 2, 3)
SELECT c.acquisition_channel, n.order_month, COUNT(*) AS orders, CAST(SUM(n.net) AS DECIMAL(38,2)) AS net_sales
FROM n JOIN c ON c.customer_id = n.customer_id
GROUP BY 1, 2
