-- max of the three largest non-null val in the closed 30-day window.
SELECT s.cust_id, s.prd_id, s.sample_date, s.label, f.f_30D_val_max_3
FROM sample_points s,
LATERAL (
  SELECT CAST(max(v) AS DOUBLE) AS f_30D_val_max_3
  FROM (
    SELECT e.val AS v
    FROM cust_events e
    WHERE e.cust_id = s.cust_id AND e.val IS NOT NULL AND e.data_date BETWEEN s.sample_date - INTERVAL 30 DAY AND s.sample_date
    ORDER BY e.val DESC
    LIMIT 3
  ) top
) f
