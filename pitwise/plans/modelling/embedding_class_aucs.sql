-- Per class c, ROC AUC of embedding element c for label = c; then the unweighted mean (class null).
WITH classes AS (SELECT DISTINCT label AS class FROM embeddings WHERE label IS NOT NULL),
s AS (SELECT k.class, CAST(e.embedding[k.class + 1] AS DOUBLE) AS score, e.label = k.class AS pos
      FROM embeddings e, classes k WHERE e.label IS NOT NULL),
c AS (SELECT class, score, count(*) FILTER (WHERE pos) AS p, count(*) FILTER (WHERE NOT pos) AS n FROM s WHERE score IS NOT NULL GROUP BY class, score),
r AS (SELECT class, p, n, coalesce(sum(n) OVER (PARTITION BY class ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM c),
a AS (SELECT CAST(class AS INTEGER) AS class, CASE WHEN sum(p) * sum(n) > 0 THEN sum(p * (below + 0.5 * n)) / (sum(p) * sum(n)) END AS auc FROM r GROUP BY class)
SELECT class, auc FROM a
UNION ALL
SELECT CAST(NULL AS INTEGER), avg(auc) FROM a
