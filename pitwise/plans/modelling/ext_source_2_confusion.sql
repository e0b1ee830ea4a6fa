-- Counts by actual TARGET and prediction EXT_SOURCE_2 < 0.2, every pair of 0 and 1 included.
WITH g AS (SELECT a.v AS actual, p.v AS prediction FROM (VALUES (0), (1)) a(v), (VALUES (0), (1)) p(v)),
c AS (SELECT TARGET AS actual, CASE WHEN EXT_SOURCE_2 < 0.2 THEN 1 ELSE 0 END AS prediction, count(*) AS n
      FROM credit_apps WHERE EXT_SOURCE_2 IS NOT NULL GROUP BY 1, 2)
SELECT CAST(g.actual AS INTEGER) AS actual, CAST(g.prediction AS INTEGER) AS prediction, CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM g LEFT JOIN c ON g.actual = c.actual AND g.prediction = c.prediction
