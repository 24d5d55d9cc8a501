WITH o AS (SELECT DISTINCT order_id, customer_id, order_date FROM fact_orders),
     c AS (SELECT DISTINCT customer_id, acquisition_channel FROM dim_customers),
     r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS n FROM o),
     w AS (SELECT a.customer_id, b.order_date IS NOT NULL AS ended,
                  CAST(floor((epoch(COALESCE(b.order_date, (SELECT MAX(order_date) FROM o))) - epoch(a.order_date)) / 86400) AS BIGINT) AS days
           FROM r a LEFT JOIN r b ON a.customer_id = b.customer_id AND b.n = 2 WHERE a.n = 1),
     b AS (SELECT acquisition_channel, days, ended FROM w JOIN c USING (customer_id)),
     d AS (SELECT acquisition_channel, days, COUNT(*) AS reordered FROM b WHERE ended GROUP BY ALL),
     k AS (SELECT d.acquisition_channel, d.days, d.reordered, COUNT(*) AS at_risk
           FROM d JOIN b ON b.acquisition_channel = d.acquisition_channel AND b.days >= d.days GROUP BY ALL)
SELECT acquisition_channel, days, at_risk, reordered,
       (SELECT product(1 - e.reordered / e.at_risk) FROM k e
        WHERE e.acquisition_channel = k.acquisition_channel AND e.days <= k.days) AS share_waiting
FROM k
