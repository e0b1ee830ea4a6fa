-- Named reducers of val over the half-open 30-day window.
SELECT s.cust_id, s.prd_id, s.sample_date, s.label, f.*
FROM sample_points s,
LATERAL (
  SELECT count(e.val) AS f_cust_id_val_30D_count, count(*) AS f_cust_id_val_30D_size, stddev_samp(e.val) AS f_cust_id_val_30D_std, var_samp(e.val) AS f_cust_id_val_30D_var, count(DISTINCT e.val) AS f_cust_id_val_30D_nunique
  FROM cust_events e
  WHERE e.cust_id = s.cust_id AND e.data_date >= s.sample_date - INTERVAL 30 DAY AND e.data_date < s.sample_date
) f
