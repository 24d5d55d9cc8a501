SELECT DISTINCT order_item_id, order_id, product_id,
       CAST(COALESCE(quantity, 1) AS INTEGER) AS quantity,
       CAST(unit_price AS DECIMAL(10,2)) AS unit_price,
       CAST(COALESCE(discount_amount, 0) AS DECIMAL(10,2)) AS discount_amount
FROM fact_order_items
