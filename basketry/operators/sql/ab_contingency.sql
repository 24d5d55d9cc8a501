WITH e AS (SELECT DISTINCT * FROM ab_test_data),
     arms AS (SELECT DISTINCT "group" FROM e),
     outcomes AS (SELECT DISTINCT converted FROM e),
     cells AS (SELECT a."group", o.converted,
                      (SELECT COUNT(*) FROM e WHERE e."group" = a."group" AND e.converted = o.converted) AS observed
               FROM arms a CROSS JOIN outcomes o)
SELECT "group", CAST(converted AS INTEGER) AS converted, CAST(observed AS BIGINT) AS observed,
       CAST(SUM(observed) OVER (PARTITION BY "group") AS DOUBLE) * SUM(observed) OVER (PARTITION BY converted)
         / SUM(observed) OVER () AS expected
FROM cells
