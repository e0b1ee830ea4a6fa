-- val sum and mean on the own product per kind over half-open 7 and 30 days.
SELECT s.cust_id, s.prd_id, s.sample_date, s.label, f.*
FROM sample_points s,
LATERAL (
  SELECT coalesce(sum(e.val) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 7 DAY AND e.kind = 0), 0) AS f_prod_id_kind0_val_7D_sum, avg(e.val) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 7 DAY AND e.kind = 0) AS f_prod_id_kind0_val_7D_mean, coalesce(sum(e.val) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 7 DAY AND e.kind = 1), 0) AS f_prod_id_kind1_val_7D_sum, avg(e.val) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 7 DAY AND e.kind = 1) AS f_prod_id_kind1_val_7D_mean, coalesce(sum(e.val) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 7 DAY AND e.kind = 2), 0) AS f_prod_id_kind2_val_7D_sum, avg(e.val) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 7 DAY AND e.kind = 2) AS f_prod_id_kind2_val_7D_mean, coalesce(sum(e.val) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 30 DAY AND e.kind = 0), 0) AS f_prod_id_kind0_val_30D_sum, avg(e.val) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 30 DAY AND e.kind = 0) AS f_prod_id_kind0_val_30D_mean, coalesce(sum(e.val) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 30 DAY AND e.kind = 1), 0) AS f_prod_id_kind1_val_30D_sum, avg(e.val) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 30 DAY AND e.kind = 1) AS f_prod_id_kind1_val_30D_mean, coalesce(sum(e.val) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 30 DAY AND e.kind = 2), 0) AS f_prod_id_kind2_val_30D_sum, avg(e.val) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 30 DAY AND e.kind = 2) AS f_prod_id_kind2_val_30D_mean
  FROM cust_events e
  WHERE e.cust_id = s.cust_id AND e.item_id = s.prd_id AND e.data_date < s.sample_date
) f
