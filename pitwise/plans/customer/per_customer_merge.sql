-- Per-customer event aggregates fully merged with per-customer sample counts.
WITH ev AS (
  SELECT cust_id, count(*) AS n_events, coalesce(sum(val), 0) AS val_sum
  FROM cust_events WHERE cust_id IS NOT NULL GROUP BY cust_id
), sp AS (
  SELECT cust_id, count(*) AS n_samples FROM sample_points WHERE cust_id IS NOT NULL GROUP BY cust_id
)
SELECT coalesce(ev.cust_id, sp.cust_id) AS cust_id, ev.n_events, CAST(ev.val_sum AS DOUBLE) AS val_sum, sp.n_samples
FROM ev FULL OUTER JOIN sp ON ev.cust_id = sp.cust_id
