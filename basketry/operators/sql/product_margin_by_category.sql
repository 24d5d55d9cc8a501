WITH l AS (SELECT DISTINCT * FROM fact_order_items),
     p AS (SELECT DISTINCT * FROM dim_products),
     c AS (SELECT p.category,
                  SUM(COALESCE(l.quantity, 1)) AS units,
                  SUM(COALESCE(l.quantity, 1) * l.unit_price - COALESCE(l.discount_amount, 0)) AS net_revenue,
                  SUM(COALESCE(l.quantity, 1) * p.cost) AS cost_of_goods
           FROM l JOIN p ON l.product_id = p.product_id GROUP BY p.category)
SELECT category, CAST(units AS BIGINT) AS units,
       CAST(net_revenue AS DECIMAL(38,2)) AS net_revenue,
       CAST(cost_of_goods AS DECIMAL(38,2)) AS cost_of_goods,
       CAST(net_revenue - cost_of_goods AS DECIMAL(38,2)) AS gross_margin,
       100 * CAST(net_revenue - cost_of_goods AS DOUBLE) / NULLIF(CAST(net_revenue AS DOUBLE), 0) AS margin_pct
FROM c
