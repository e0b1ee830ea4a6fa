-- As-of aggregates since the floor (earliest sample minus 180 days).
SELECT s.cust_id, s.prd_id, s.sample_date, s.label, f.*
FROM sample_points s,
LATERAL (
  SELECT count(*) AS f_val_count, coalesce(sum(e.val), 0) AS f_val_sum, avg(e.val) AS f_val_mean, max(e.val) AS f_val_max, min(e.val) AS f_val_min
  FROM cust_events e
  WHERE e.cust_id = s.cust_id AND e.data_date >= (SELECT min(sample_date) FROM sample_points) - INTERVAL 180 DAY AND e.data_date <= s.sample_date
) f
