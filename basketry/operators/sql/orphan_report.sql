WITH o AS (SELECT DISTINCT * FROM fact_orders),
     l AS (SELECT DISTINCT * FROM fact_order_items),
     r AS (
       SELECT 'fact_orders.customer_id' AS relation, customer_id AS key_value, COUNT(*) AS orphan_rows
       FROM o WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL)
       GROUP BY customer_id
       UNION ALL
       SELECT 'fact_orders.promotion_id', promotion_id, COUNT(*)
       FROM o WHERE promotion_id IS NOT NULL AND promotion_id NOT IN (SELECT promotion_id FROM dim_promotions WHERE promotion_id IS NOT NULL)
       GROUP BY promotion_id
       UNION ALL
       SELECT 'fact_order_items.order_id', order_id, COUNT(*)
       FROM l WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM fact_orders WHERE order_id IS NOT NULL)
       GROUP BY order_id
       UNION ALL
       SELECT 'fact_order_items.product_id', product_id, COUNT(*)
       FROM l WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL)
       GROUP BY product_id)
SELECT relation, CAST(key_value AS BIGINT) AS key_value, CAST(orphan_rows AS BIGINT) AS orphan_rows FROM r
