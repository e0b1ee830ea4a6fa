-- ROC AUC of EXT_SOURCE_3 as a score for TARGET = 0, ties counting one half.
WITH s AS (SELECT EXT_SOURCE_3 AS score, TARGET = 0 AS pos FROM credit_apps WHERE EXT_SOURCE_3 IS NOT NULL AND TARGET IS NOT NULL),
c AS (SELECT score, count(*) FILTER (WHERE pos) AS p, count(*) FILTER (WHERE NOT pos) AS n FROM s GROUP BY score),
r AS (SELECT p, n, coalesce(sum(n) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM c)
SELECT 'roc_auc' AS metric,
       CASE WHEN sum(p) * sum(n) > 0 THEN sum(p * (below + 0.5 * n)) / (sum(p) * sum(n)) END AS value,
       CAST(sum(p) + sum(n) AS BIGINT) AS n_rows
FROM r
