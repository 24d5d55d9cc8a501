WITH c AS (SELECT DISTINCT * FROM dim_customers),
     ao AS (SELECT DISTINCT * FROM fact_orders WHERE order_date < TIMESTAMP '2026-01-01 00:00:00'),
     l AS (SELECT DISTINCT * FROM fact_order_items),
     s AS (SELECT order_id, SUM(COALESCE(quantity, 1) * unit_price - COALESCE(discount_amount, 0)) AS net FROM l GROUP BY order_id),
     h AS (SELECT o.customer_id, MAX(o.order_date) AS last_order, COUNT(DISTINCT o.order_id) AS frequency,
                  COALESCE(SUM(s.net), 0) AS monetary
           FROM ao o LEFT JOIN s ON o.order_id = s.order_id GROUP BY o.customer_id),
     t AS (SELECT c.customer_id, c.age, c.region, c.acquisition_channel,
                  COALESCE(floor((epoch(TIMESTAMP '2026-01-01 00:00:00') - epoch(h.last_order)) / 86400), 365) AS recency,
                  COALESCE(h.frequency, 0) AS frequency, COALESCE(h.monetary, 0) AS monetary
           FROM c LEFT JOIN h ON c.customer_id = h.customer_id),
     region_levels AS (SELECT region AS level, ROW_NUMBER() OVER (ORDER BY region COLLATE "binary" NULLS LAST) AS pos
                       FROM (SELECT DISTINCT region FROM t)),
     channel_levels AS (SELECT acquisition_channel AS level, ROW_NUMBER() OVER (ORDER BY acquisition_channel COLLATE "binary" NULLS LAST) AS pos
                        FROM (SELECT DISTINCT acquisition_channel FROM t))
SELECT customer_id, 'age' AS feature, CAST(age AS DOUBLE) AS value FROM t
UNION ALL SELECT customer_id, 'recency', CAST(recency AS DOUBLE) FROM t
UNION ALL SELECT customer_id, 'frequency', CAST(frequency AS DOUBLE) FROM t
UNION ALL SELECT customer_id, 'monetary', CAST(monetary AS DOUBLE) FROM t
UNION ALL
SELECT t.customer_id, 'region=' || COALESCE(r.level, 'NULL'),
       CASE WHEN t.region IS NOT DISTINCT FROM r.level THEN 1.0 ELSE 0.0 END
FROM t CROSS JOIN region_levels r WHERE r.pos > 1
UNION ALL
SELECT t.customer_id, 'acquisition_channel=' || COALESCE(ch.level, 'NULL'),
       CASE WHEN t.acquisition_channel IS NOT DISTINCT FROM ch.level THEN 1.0 ELSE 0.0 END
FROM t CROSS JOIN channel_levels ch WHERE ch.pos > 1
