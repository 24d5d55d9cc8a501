WITH k AS (
  SELECT 'dim_promotions' AS table_name, promotion_id AS key_value, COUNT(*) AS occurrences,
         COUNT(DISTINCT (promotion_id, promo_name, discount_pct)) AS distinct_rows
  FROM dim_promotions GROUP BY promotion_id
  UNION ALL
  SELECT 'dim_products', product_id, COUNT(*), COUNT(DISTINCT (product_id, product_name, category, price, cost))
  FROM dim_products GROUP BY product_id
  UNION ALL
  SELECT 'dim_customers', customer_id, COUNT(*),
         COUNT(DISTINCT (customer_id, sign_up_date, age, region, acquisition_channel))
  FROM dim_customers GROUP BY customer_id
  UNION ALL
  SELECT 'fact_orders', order_id, COUNT(*), COUNT(DISTINCT (order_id, customer_id, order_date, promotion_id))
  FROM fact_orders GROUP BY order_id
  UNION ALL
  SELECT 'fact_order_items', order_item_id, COUNT(*),
         COUNT(DISTINCT (order_item_id, order_id, product_id, quantity, unit_price, discount_amount))
  FROM fact_order_items GROUP BY order_item_id
)
SELECT table_name, CAST(key_value AS BIGINT) AS key_value, CAST(occurrences AS BIGINT) AS occurrences,
       CAST(distinct_rows AS BIGINT) AS distinct_rows
FROM k WHERE occurrences > 1
