-- val sum per kind and per item over the half-open 30-day window.
SELECT s.cust_id, s.prd_id, s.sample_date, s.label, f.*
FROM sample_points s,
LATERAL (
  SELECT coalesce(sum(e.val) FILTER (WHERE e.kind = 0), 0) AS f_cust_id_kind0_val_30D_sum, coalesce(sum(e.val) FILTER (WHERE e.kind = 1), 0) AS f_cust_id_kind1_val_30D_sum, coalesce(sum(e.val) FILTER (WHERE e.kind = 2), 0) AS f_cust_id_kind2_val_30D_sum, coalesce(sum(e.val) FILTER (WHERE e.item = 0), 0) AS f_cust_id_item0_val_30D_sum, coalesce(sum(e.val) FILTER (WHERE e.item = 1), 0) AS f_cust_id_item1_val_30D_sum, coalesce(sum(e.val) FILTER (WHERE e.item = 2), 0) AS f_cust_id_item2_val_30D_sum, coalesce(sum(e.val) FILTER (WHERE e.item = 3), 0) AS f_cust_id_item3_val_30D_sum
  FROM cust_events e
  WHERE e.cust_id = s.cust_id AND e.data_date >= s.sample_date - INTERVAL 30 DAY AND e.data_date < s.sample_date
) f
