WITH e AS (SELECT DISTINCT * FROM ab_test_data),
     s AS (SELECT
             COUNT(purchase_amount) FILTER (WHERE "group" = 'Control') AS n1,
             COUNT(purchase_amount) FILTER (WHERE "group" = 'Treatment') AS n2,
             CAST(AVG(purchase_amount) FILTER (WHERE "group" = 'Control') AS DOUBLE) AS m1,
             CAST(AVG(purchase_amount) FILTER (WHERE "group" = 'Treatment') AS DOUBLE) AS m2,
             var_samp(CAST(purchase_amount AS DOUBLE)) FILTER (WHERE "group" = 'Control') AS v1,
             var_samp(CAST(purchase_amount AS DOUBLE)) FILTER (WHERE "group" = 'Treatment') AS v2
           FROM e WHERE converted = 1 AND purchase_amount IS NOT NULL),
     w AS (SELECT *, v1 / n1 AS a, v2 / n2 AS b FROM s),
     t AS (SELECT n1, n2, m1, m2,
                  CASE WHEN n1 >= 2 AND n2 >= 2 AND a + b > 0 THEN (m1 - m2) / sqrt(a + b) END AS statistic,
                  CASE WHEN n1 >= 2 AND n2 >= 2 AND a + b > 0 THEN pow(a + b, 2) / (pow(a, 2) / (n1 - 1) + pow(b, 2) / (n2 - 1)) END AS dof
           FROM w),
     -- Two-sided Student-t tail, integrating the density over x = |t| + u / (1 - u), u in [0, 1).
     tail AS (SELECT 2 * SUM(
                exp(lgamma((t.dof + 1) / 2) - lgamma(t.dof / 2)) / sqrt(t.dof * pi())
                * pow(1 + pow(abs(t.statistic) + u / (1 - u), 2) / t.dof, -(t.dof + 1) / 2)
                / pow(1 - u, 2) / 20000) AS p
              FROM t, (SELECT (i + 0.5) / 20000 AS u FROM range(20000) r(i)) g
              WHERE t.dof IS NOT NULL)
SELECT CAST(n1 AS BIGINT) AS n_control, CAST(n2 AS BIGINT) AS n_treatment, m1 AS mean_control, m2 AS mean_treatment,
       statistic, dof, CASE WHEN dof IS NOT NULL THEN tail.p END AS p_value
FROM t LEFT JOIN tail ON TRUE
