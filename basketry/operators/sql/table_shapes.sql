SELECT 'dim_promotions' AS table_name, COUNT(*) AS rows, 3 AS columns FROM dim_promotions
UNION ALL SELECT 'dim_products', COUNT(*), 5 FROM dim_products
UNION ALL SELECT 'dim_customers', COUNT(*), 5 FROM dim_customers
UNION ALL SELECT 'fact_orders', COUNT(*), 4 FROM fact_orders
UNION ALL SELECT 'fact_order_items', COUNT(*), 6 FROM fact_order_items
