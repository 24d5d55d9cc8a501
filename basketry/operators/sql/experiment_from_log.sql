WITH e AS (SELECT DISTINCT * FROM checkout_events),
     a AS (SELECT user_id, MIN("group") AS g, MIN(event_time) AS t FROM e WHERE event_type = 'assigned'
           GROUP BY user_id HAVING COUNT(DISTINCT "group") = 1),
     p AS (SELECT user_id, amount, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS n
           FROM e JOIN a USING (user_id) WHERE event_type = 'purchase' AND event_time >= t)
SELECT a.user_id, a.g AS "group", CAST(n IS NOT NULL AS INTEGER) AS converted,
       CAST(CASE WHEN n IS NULL THEN 0 ELSE amount END AS DECIMAL(10,2)) AS purchase_amount
FROM a LEFT JOIN p ON p.user_id = a.user_id AND p.n = 1
