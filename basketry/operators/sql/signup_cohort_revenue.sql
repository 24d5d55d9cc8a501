WITH c AS (SELECT DISTINCT * FROM dim_customers),
     o AS (SELECT DISTINCT * FROM fact_orders),
     l AS (SELECT DISTINCT * FROM fact_order_items),
     j AS (SELECT strftime(c.sign_up_date, '%Y-%m') AS cohort_month,
                  strftime(o.order_date, '%Y-%m') AS order_month,
                  (year(o.order_date) * 12 + month(o.order_date)) - (year(c.sign_up_date) * 12 + month(c.sign_up_date)) AS m,
                  c.customer_id,
                  COALESCE(l.quantity, 1) * l.unit_price - COALESCE(l.discount_amount, 0) AS net
           FROM c JOIN o ON c.customer_id = o.customer_id JOIN l ON o.order_id = l.order_id)
SELECT cohort_month, order_month, CAST(MIN(m) AS INTEGER) AS months_since_signup,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS active_customers,
       CAST(SUM(net) AS DECIMAL(38,2)) AS net_sales
FROM j GROUP BY cohort_month, order_month
