WITH o AS (SELECT DISTINCT * FROM fact_orders),
     l AS (SELECT DISTINCT * FROM fact_order_items),
     pr AS (SELECT DISTINCT * FROM dim_promotions),
     j AS (SELECT l.order_item_id, l.order_id, o.promotion_id,
                  CAST(COALESCE(l.discount_amount, 0) AS DECIMAL(10,2)) AS recorded_discount,
                  CAST(ROUND(l.unit_price * COALESCE(l.quantity, 1) * COALESCE(pr.discount_pct, 0), 2) AS DECIMAL(38,2)) AS expected_discount
           FROM l JOIN o ON l.order_id = o.order_id LEFT JOIN pr ON o.promotion_id = pr.promotion_id)
SELECT *, recorded_discount <> expected_discount AS mismatch FROM j
