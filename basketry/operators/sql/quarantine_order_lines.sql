WITH l AS (SELECT DISTINCT order_item_id, order_id, product_id,
                  CAST(COALESCE(quantity, 1) AS INTEGER) AS quantity,
                  CAST(unit_price AS DECIMAL(10,2)) AS unit_price,
                  CAST(COALESCE(discount_amount, 0) AS DECIMAL(10,2)) AS discount_amount
           FROM fact_order_items),
     r AS (SELECT l.*,
                  CASE WHEN NOT EXISTS (SELECT 1 FROM fact_orders o WHERE o.order_id = l.order_id) THEN 'orphan_order'
                       WHEN NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_id = l.product_id) THEN 'unknown_product'
                  END AS reason
           FROM l)
SELECT * FROM r WHERE reason IS NOT NULL
