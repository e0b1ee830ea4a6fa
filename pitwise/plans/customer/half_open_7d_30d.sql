-- Count, sum and mean of val over half-open 7 and 30 days.
SELECT s.cust_id, s.prd_id, s.sample_date, s.label, f.*
FROM sample_points s,
LATERAL (
  SELECT count(*) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 7 DAY) AS f_cust_id_val_7D_count, coalesce(sum(e.val) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 7 DAY), 0) AS f_cust_id_val_7D_sum, avg(e.val) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 7 DAY) AS f_cust_id_val_7D_mean, count(*) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 30 DAY) AS f_cust_id_val_30D_count, coalesce(sum(e.val) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 30 DAY), 0) AS f_cust_id_val_30D_sum, avg(e.val) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 30 DAY) AS f_cust_id_val_30D_mean
  FROM cust_events e
  WHERE e.cust_id = s.cust_id AND e.data_date < s.sample_date
) f
