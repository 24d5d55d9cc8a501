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
     t AS (SELECT dof, CASE WHEN dof = 0 THEN 0.0 WHEN dof = 1 THEN yates ELSE plain END AS statistic FROM s),
     -- Upper tail for one degree of freedom: 2 x P(Z > sqrt(statistic)), midpoint rule over [z, z + 40].
     tail AS (SELECT 2 * SUM(exp(-0.5 * pow(sqrt(t.statistic) + (i + 0.5) * 0.002, 2)) / sqrt(2 * pi()) * 0.002) AS p
              FROM t, range(20000) r(i))
SELECT t.statistic, CAST(t.dof AS BIGINT) AS dof,
       CASE WHEN t.dof = 0 THEN 1.0 ELSE tail.p END AS p_value
FROM t, tail
