-- Activity on the sample's own product over half-open 7 and 30 days.
SELECT s.cust_id, s.prd_id, s.sample_date, s.label, f.*
FROM sample_points s,
LATERAL (
  SELECT coalesce(sum(e.val) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 7 DAY), 0) AS f_prod_id_val_7D_sum, avg(e.val) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 7 DAY) AS f_prod_id_val_7D_mean, CAST(coalesce(sum(e.cnt) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 7 DAY), 0) AS BIGINT) AS f_prod_id_cnt_7D_sum, coalesce(sum(e.val) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 30 DAY), 0) AS f_prod_id_val_30D_sum, avg(e.val) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 30 DAY) AS f_prod_id_val_30D_mean, CAST(coalesce(sum(e.cnt) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 30 DAY), 0) AS BIGINT) AS f_prod_id_cnt_30D_sum
  FROM cust_events e
  WHERE e.cust_id = s.cust_id AND e.item_id = s.prd_id AND e.data_date < s.sample_date
) f
