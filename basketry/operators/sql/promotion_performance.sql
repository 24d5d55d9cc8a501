WITH o AS (SELECT DISTINCT * FROM fact_orders),
     l AS (SELECT DISTINCT * FROM fact_order_items),
     pr AS (SELECT DISTINCT * FROM dim_promotions),
     s AS (SELECT order_id, SUM(COALESCE(quantity, 1) * unit_price) AS gross,
                  SUM(COALESCE(discount_amount, 0)) AS disc
           FROM l GROUP BY order_id),
     c AS (SELECT o.promotion_id, COUNT(*) AS orders,
                  CAST(COALESCE(SUM(s.gross), 0) AS DECIMAL(38,2)) AS gross_sales,
                  CAST(COALESCE(SUM(s.disc), 0) AS DECIMAL(38,2)) AS discount_total
           FROM o LEFT JOIN s ON o.order_id = s.order_id GROUP BY o.promotion_id)
SELECT c.promotion_id, pr.promo_name, CAST(c.orders AS BIGINT) AS orders, c.gross_sales, c.discount_total,
       CAST(c.gross_sales - c.discount_total AS DECIMAL(38,2)) AS net_sales,
       CAST(c.discount_total AS DOUBLE) / NULLIF(CAST(c.gross_sales AS DOUBLE), 0) AS discount_share
FROM c LEFT JOIN pr ON c.promotion_id = pr.promotion_id
