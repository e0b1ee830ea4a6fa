-- Quartiles of val over the half-open 30-day window.
SELECT s.cust_id, s.prd_id, s.sample_date, s.label, f.*
FROM sample_points s,
LATERAL (
  SELECT quantile_cont(e.val, 0.25) AS f_cust_id_val_30D_quantile25, quantile_cont(e.val, 0.75) AS f_cust_id_val_30D_quantile75
  FROM cust_events e
  WHERE e.cust_id = s.cust_id AND e.data_date >= s.sample_date - INTERVAL 30 DAY AND e.data_date < s.sample_date
) f
