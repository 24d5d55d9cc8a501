WITH l AS (SELECT DISTINCT * FROM fact_order_items),
     c AS (SELECT product_id, COUNT(*) AS n FROM l GROUP BY product_id)
SELECT product_id, CAST(n AS BIGINT) AS est_lines FROM c WHERE n * 100 >= (SELECT COUNT(*) FROM l)
