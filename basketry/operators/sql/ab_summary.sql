WITH e AS (SELECT DISTINCT * FROM ab_test_data)
SELECT "group", CAST(COUNT(*) AS BIGINT) AS total_users, CAST(SUM(converted) AS BIGINT) AS converted_users,
       CAST(round_even(CAST(SUM(converted) AS DECIMAL(38,0)) * 100 / COUNT(*), 2) AS DOUBLE) AS conversion_rate,
       CAST(round_even(SUM(purchase_amount) FILTER (WHERE purchase_amount > 0)
                       / NULLIF(COUNT(*) FILTER (WHERE purchase_amount > 0), 0), 2) AS DOUBLE) AS average_order_value
FROM e GROUP BY "group"
