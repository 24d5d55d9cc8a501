WITH e AS (SELECT DISTINCT * FROM ab_test_data),
     arms AS (SELECT DISTINCT "group" FROM e),
     outcomes AS (SELECT DISTINCT converted FROM e),
     cells AS (SELECT a."group", o.converted,
                      (SELECT COUNT(*) FROM e WHERE e."group" = a."group" AND e.converted = o.converted) AS observed
               FROM arms a CROSS JOIN outcomes o),
     x AS (SELECT observed, CAST(SUM(observed) OVER (PARTITION BY "group") AS DOUBLE) * SUM(observed) OVER (PARTITION BY converted)
                  / SUM(observed) OVER () AS expected FROM cells),
     s AS (SELECT ((SELECT COUNT(*) FROM arms) - 1) * ((SELECT COUNT(*) FROM outcomes) - 1) AS dof,
                  SUM(pow(abs(observed - expected), 2) / expected) AS plain,
                  SUM(pow(greatest(abs(observed - expected) - 0.5, 0), 2) / expected) AS yates
           FROM x),
     chi AS (SELECT dof, CASE WHEN dof = 0 THEN 0.0 WHEN dof = 1 THEN yates ELSE plain END AS statistic FROM s),
     -- Upper tail for one degree of freedom: 2 x P(Z > sqrt(statistic)), midpoint rule over [z, z + 40].
     chi_tail AS (SELECT 2 * SUM(exp(-0.5 * pow(sqrt(chi.statistic) + (i + 0.5) * 0.002, 2)) / sqrt(2 * pi()) * 0.002) AS p
                  FROM chi, range(20000) r(i)),
     shares AS (SELECT AVG(converted) FILTER (WHERE "group" = 'Treatment') - AVG(converted) FILTER (WHERE "group" = 'Control') AS d FROM e),
     m AS (SELECT
             COUNT(purchase_amount) FILTER (WHERE "group" = 'Control') AS n1,
             COUNT(purchase_amount) FILTER (WHERE "group" = 'Treatment') AS n2,
             CAST(AVG(purchase_amount) FILTER (WHERE "group" = 'Control') AS DOUBLE) AS m1,
             CAST(AVG(purchase_amount) FILTER (WHERE "group" = 'Treatment') AS DOUBLE) AS m2,
             var_samp(CAST(purchase_amount AS DOUBLE)) FILTER (WHERE "group" = 'Control') AS v1,
             var_samp(CAST(purchase_amount AS DOUBLE)) FILTER (WHERE "group" = 'Treatment') AS v2
           FROM e WHERE converted = 1 AND purchase_amount IS NOT NULL),
     w AS (SELECT *, v1 / n1 AS a, v2 / n2 AS b FROM m),
     t AS (SELECT m1, m2,
                  CASE WHEN n1 >= 2 AND n2 >= 2 AND a + b > 0 THEN (m1 - m2) / sqrt(a + b) END AS statistic,
                  CASE WHEN n1 >= 2 AND n2 >= 2 AND a + b > 0 THEN pow(a + b, 2) / (pow(a, 2) / (n1 - 1) + pow(b, 2) / (n2 - 1)) END AS dof
           FROM w),
     -- Two-sided Student-t tail, integrating the density over x = |t| + u / (1 - u), u in [0, 1).
     t_tail AS (SELECT 2 * SUM(
                  exp(lgamma((t.dof + 1) / 2) - lgamma(t.dof / 2)) / sqrt(t.dof * pi())
                  * pow(1 + pow(abs(t.statistic) + u / (1 - u), 2) / t.dof, -(t.dof + 1) / 2)
                  / pow(1 - u, 2) / 20000) AS p
                FROM t, (SELECT (i + 0.5) / 20000 AS u FROM range(20000) r(i)) g
                WHERE t.dof IS NOT NULL),
     rows AS (
       SELECT 'conversion' AS test, chi.statistic, CAST(chi.dof AS DOUBLE) AS dof,
              CASE WHEN chi.dof = 0 THEN 1.0 ELSE chi_tail.p END AS p_value, CAST(shares.d AS DOUBLE) AS difference
       FROM chi, chi_tail, shares
       UNION ALL
       SELECT 'order_value', t.statistic, t.dof, CASE WHEN t.dof IS NOT NULL THEN t_tail.p END, t.m2 - t.m1
       FROM t LEFT JOIN t_tail ON TRUE)
SELECT *, COALESCE(p_value < 0.05, FALSE) AS significant FROM rows
