SELECT 'dim_promotions' AS table_name, 'promotion_id' AS column_name, CAST(COUNT(*) FILTER (WHERE promotion_id IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS too_long, CAST(0 AS BIGINT) AS out_of_range FROM dim_promotions
UNION ALL
SELECT 'dim_promotions' AS table_name, 'promo_name' AS column_name, CAST(COUNT(*) FILTER (WHERE promo_name IS NULL) AS BIGINT) AS null_count, CAST(COUNT(*) FILTER (WHERE length(promo_name) > 50) AS BIGINT) AS too_long, CAST(0 AS BIGINT) AS out_of_range FROM dim_promotions
UNION ALL
SELECT 'dim_promotions' AS table_name, 'discount_pct' AS column_name, CAST(COUNT(*) FILTER (WHERE discount_pct IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS too_long, CAST(COUNT(*) FILTER (WHERE abs(CAST(discount_pct AS DECIMAL(38,2))) > 999.99) AS BIGINT) AS out_of_range FROM dim_promotions
UNION ALL
SELECT 'dim_products' AS table_name, 'product_id' AS column_name, CAST(COUNT(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS too_long, CAST(0 AS BIGINT) AS out_of_range FROM dim_products
UNION ALL
SELECT 'dim_products' AS table_name, 'product_name' AS column_name, CAST(COUNT(*) FILTER (WHERE product_name IS NULL) AS BIGINT) AS null_count, CAST(COUNT(*) FILTER (WHERE length(product_name) > 100) AS BIGINT) AS too_long, CAST(0 AS BIGINT) AS out_of_range FROM dim_products
UNION ALL
SELECT 'dim_products' AS table_name, 'category' AS column_name, CAST(COUNT(*) FILTER (WHERE category IS NULL) AS BIGINT) AS null_count, CAST(COUNT(*) FILTER (WHERE length(category) > 50) AS BIGINT) AS too_long, CAST(0 AS BIGINT) AS out_of_range FROM dim_products
UNION ALL
SELECT 'dim_products' AS table_name, 'price' AS column_name, CAST(COUNT(*) FILTER (WHERE price IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS too_long, CAST(COUNT(*) FILTER (WHERE abs(CAST(price AS DECIMAL(38,2))) > 99999999.99) AS BIGINT) AS out_of_range FROM dim_products
UNION ALL
SELECT 'dim_products' AS table_name, 'cost' AS column_name, CAST(COUNT(*) FILTER (WHERE cost IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS too_long, CAST(COUNT(*) FILTER (WHERE abs(CAST(cost AS DECIMAL(38,2))) > 99999999.99) AS BIGINT) AS out_of_range FROM dim_products
UNION ALL
SELECT 'dim_customers' AS table_name, 'customer_id' AS column_name, CAST(COUNT(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS too_long, CAST(0 AS BIGINT) AS out_of_range FROM dim_customers
UNION ALL
SELECT 'dim_customers' AS table_name, 'sign_up_date' AS column_name, CAST(COUNT(*) FILTER (WHERE sign_up_date IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS too_long, CAST(0 AS BIGINT) AS out_of_range FROM dim_customers
UNION ALL
SELECT 'dim_customers' AS table_name, 'age' AS column_name, CAST(COUNT(*) FILTER (WHERE age IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS too_long, CAST(0 AS BIGINT) AS out_of_range FROM dim_customers
UNION ALL
SELECT 'dim_customers' AS table_name, 'region' AS column_name, CAST(COUNT(*) FILTER (WHERE region IS NULL) AS BIGINT) AS null_count, CAST(COUNT(*) FILTER (WHERE length(region) > 50) AS BIGINT) AS too_long, CAST(0 AS BIGINT) AS out_of_range FROM dim_customers
UNION ALL
SELECT 'dim_customers' AS table_name, 'acquisition_channel' AS column_name, CAST(COUNT(*) FILTER (WHERE acquisition_channel IS NULL) AS BIGINT) AS null_count, CAST(COUNT(*) FILTER (WHERE length(acquisition_channel) > 50) AS BIGINT) AS too_long, CAST(0 AS BIGINT) AS out_of_range FROM dim_customers
UNION ALL
SELECT 'fact_orders' AS table_name, 'order_id' AS column_name, CAST(COUNT(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS too_long, CAST(0 AS BIGINT) AS out_of_range FROM fact_orders
UNION ALL
SELECT 'fact_orders' AS table_name, 'customer_id' AS column_name, CAST(COUNT(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS too_long, CAST(0 AS BIGINT) AS out_of_range FROM fact_orders
UNION ALL
SELECT 'fact_orders' AS table_name, 'order_date' AS column_name, CAST(COUNT(*) FILTER (WHERE order_date IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS too_long, CAST(0 AS BIGINT) AS out_of_range FROM fact_orders
UNION ALL
SELECT 'fact_orders' AS table_name, 'promotion_id' AS column_name, CAST(COUNT(*) FILTER (WHERE promotion_id IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS too_long, CAST(0 AS BIGINT) AS out_of_range FROM fact_orders
UNION ALL
SELECT 'fact_order_items' AS table_name, 'order_item_id' AS column_name, CAST(COUNT(*) FILTER (WHERE order_item_id IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS too_long, CAST(0 AS BIGINT) AS out_of_range FROM fact_order_items
UNION ALL
SELECT 'fact_order_items' AS table_name, 'order_id' AS column_name, CAST(COUNT(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS too_long, CAST(0 AS BIGINT) AS out_of_range FROM fact_order_items
UNION ALL
SELECT 'fact_order_items' AS table_name, 'product_id' AS column_name, CAST(COUNT(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS too_long, CAST(0 AS BIGINT) AS out_of_range FROM fact_order_items
UNION ALL
SELECT 'fact_order_items' AS table_name, 'quantity' AS column_name, CAST(COUNT(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS too_long, CAST(0 AS BIGINT) AS out_of_range FROM fact_order_items
UNION ALL
SELECT 'fact_order_items' AS table_name, 'unit_price' AS column_name, CAST(COUNT(*) FILTER (WHERE unit_price IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS too_long, CAST(COUNT(*) FILTER (WHERE abs(CAST(unit_price AS DECIMAL(38,2))) > 99999999.99) AS BIGINT) AS out_of_range FROM fact_order_items
UNION ALL
SELECT 'fact_order_items' AS table_name, 'discount_amount' AS column_name, CAST(COUNT(*) FILTER (WHERE discount_amount IS NULL) AS BIGINT) AS null_count, CAST(0 AS BIGINT) AS too_long, CAST(COUNT(*) FILTER (WHERE abs(CAST(discount_amount AS DECIMAL(38,2))) > 99999999.99) AS BIGINT) AS out_of_range FROM fact_order_items
