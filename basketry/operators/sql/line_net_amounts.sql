SELECT order_item_id, order_id, product_id,
       CAST(COALESCE(quantity, 1) * unit_price - COALESCE(discount_amount, 0) AS DECIMAL(38,2)) AS item_spend
FROM (SELECT DISTINCT * FROM fact_order_items)
