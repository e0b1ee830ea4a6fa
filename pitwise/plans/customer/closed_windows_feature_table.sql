-- Feature table: val over closed 30/90/180-day windows, cnt since the floor, and both per kind.
SELECT s.cust_id, s.prd_id, s.sample_date, s.label, f.*
FROM sample_points s,
LATERAL (
  SELECT CAST(coalesce(sum(e.val) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 30 DAY), 0) AS DOUBLE) AS f_30D_val_sum,
         avg(e.val) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 30 DAY) AS f_30D_val_mean,
         CAST(coalesce(sum(e.val) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 90 DAY), 0) AS DOUBLE) AS f_90D_val_sum,
         avg(e.val) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 90 DAY) AS f_90D_val_mean,
         CAST(coalesce(sum(e.val) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 180 DAY), 0) AS DOUBLE) AS f_180D_val_sum,
         avg(e.val) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 180 DAY) AS f_180D_val_mean,
         CAST(coalesce(sum(e.cnt), 0) AS DOUBLE) AS f_cnt_sum,
         avg(e.cnt) AS f_cnt_mean,
         CAST(coalesce(sum(e.cnt) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 30 DAY AND e.kind = 0), 0) AS DOUBLE) AS f_kind0_30D_cnt_sum,
         CAST(avg(e.cnt) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 30 DAY AND e.kind = 0) AS DOUBLE) AS f_kind0_30D_cnt_mean,
         CAST(coalesce(sum(e.cnt) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 30 DAY AND e.kind = 1), 0) AS DOUBLE) AS f_kind1_30D_cnt_sum,
         CAST(avg(e.cnt) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 30 DAY AND e.kind = 1) AS DOUBLE) AS f_kind1_30D_cnt_mean,
         CAST(coalesce(sum(e.cnt) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 30 DAY AND e.kind = 2), 0) AS DOUBLE) AS f_kind2_30D_cnt_sum,
         CAST(avg(e.cnt) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 30 DAY AND e.kind = 2) AS DOUBLE) AS f_kind2_30D_cnt_mean,
         CAST(coalesce(sum(e.cnt) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 90 DAY AND e.kind = 0), 0) AS DOUBLE) AS f_kind0_90D_cnt_sum,
         CAST(avg(e.cnt) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 90 DAY AND e.kind = 0) AS DOUBLE) AS f_kind0_90D_cnt_mean,
         CAST(coalesce(sum(e.cnt) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 90 DAY AND e.kind = 1), 0) AS DOUBLE) AS f_kind1_90D_cnt_sum,
         CAST(avg(e.cnt) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 90 DAY AND e.kind = 1) AS DOUBLE) AS f_kind1_90D_cnt_mean,
         CAST(coalesce(sum(e.cnt) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 90 DAY AND e.kind = 2), 0) AS DOUBLE) AS f_kind2_90D_cnt_sum,
         CAST(avg(e.cnt) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 90 DAY AND e.kind = 2) AS DOUBLE) AS f_kind2_90D_cnt_mean,
         CAST(coalesce(sum(e.cnt) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 180 DAY AND e.kind = 0), 0) AS DOUBLE) AS f_kind0_180D_cnt_sum,
         CAST(avg(e.cnt) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 180 DAY AND e.kind = 0) AS DOUBLE) AS f_kind0_180D_cnt_mean,
         CAST(coalesce(sum(e.cnt) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 180 DAY AND e.kind = 1), 0) AS DOUBLE) AS f_kind1_180D_cnt_sum,
         CAST(avg(e.cnt) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 180 DAY AND e.kind = 1) AS DOUBLE) AS f_kind1_180D_cnt_mean,
         CAST(coalesce(sum(e.cnt) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 180 DAY AND e.kind = 2), 0) AS DOUBLE) AS f_kind2_180D_cnt_sum,
         CAST(avg(e.cnt) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 180 DAY AND e.kind = 2) AS DOUBLE) AS f_kind2_180D_cnt_mean,
         CAST(coalesce(sum(e.val) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 30 DAY AND e.kind = 0), 0) AS DOUBLE) AS f_kind0_30D_val_sum,
         CAST(avg(e.val) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 30 DAY AND e.kind = 0) AS DOUBLE) AS f_kind0_30D_val_mean,
         CAST(coalesce(sum(e.val) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 30 DAY AND e.kind = 1), 0) AS DOUBLE) AS f_kind1_30D_val_sum,
         CAST(avg(e.val) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 30 DAY AND e.kind = 1) AS DOUBLE) AS f_kind1_30D_val_mean,
         CAST(coalesce(sum(e.val) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 30 DAY AND e.kind = 2), 0) AS DOUBLE) AS f_kind2_30D_val_sum,
         CAST(avg(e.val) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 30 DAY AND e.kind = 2) AS DOUBLE) AS f_kind2_30D_val_mean,
         CAST(coalesce(sum(e.val) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 30 DAY AND e.kind = 3), 0) AS DOUBLE) AS f_kind3_30D_val_sum,
         CAST(avg(e.val) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 30 DAY AND e.kind = 3) AS DOUBLE) AS f_kind3_30D_val_mean,
         CAST(coalesce(sum(e.val) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 90 DAY AND e.kind = 0), 0) AS DOUBLE) AS f_kind0_90D_val_sum,
         CAST(avg(e.val) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 90 DAY AND e.kind = 0) AS DOUBLE) AS f_kind0_90D_val_mean,
         CAST(coalesce(sum(e.val) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 90 DAY AND e.kind = 1), 0) AS DOUBLE) AS f_kind1_90D_val_sum,
         CAST(avg(e.val) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 90 DAY AND e.kind = 1) AS DOUBLE) AS f_kind1_90D_val_mean,
         CAST(coalesce(sum(e.val) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 90 DAY AND e.kind = 2), 0) AS DOUBLE) AS f_kind2_90D_val_sum,
         CAST(avg(e.val) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 90 DAY AND e.kind = 2) AS DOUBLE) AS f_kind2_90D_val_mean,
         CAST(coalesce(sum(e.val) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 90 DAY AND e.kind = 3), 0) AS DOUBLE) AS f_kind3_90D_val_sum,
         CAST(avg(e.val) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 90 DAY AND e.kind = 3) AS DOUBLE) AS f_kind3_90D_val_mean,
         CAST(coalesce(sum(e.val) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 180 DAY AND e.kind = 0), 0) AS DOUBLE) AS f_kind0_180D_val_sum,
         CAST(avg(e.val) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 180 DAY AND e.kind = 0) AS DOUBLE) AS f_kind0_180D_val_mean,
         CAST(coalesce(sum(e.val) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 180 DAY AND e.kind = 1), 0) AS DOUBLE) AS f_kind1_180D_val_sum,
         CAST(avg(e.val) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 180 DAY AND e.kind = 1) AS DOUBLE) AS f_kind1_180D_val_mean,
         CAST(coalesce(sum(e.val) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 180 DAY AND e.kind = 2), 0) AS DOUBLE) AS f_kind2_180D_val_sum,
         CAST(avg(e.val) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 180 DAY AND e.kind = 2) AS DOUBLE) AS f_kind2_180D_val_mean,
         CAST(coalesce(sum(e.val) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 180 DAY AND e.kind = 3), 0) AS DOUBLE) AS f_kind3_180D_val_sum,
         CAST(avg(e.val) FILTER (WHERE e.data_date >= s.sample_date - INTERVAL 180 DAY AND e.kind = 3) AS DOUBLE) AS f_kind3_180D_val_mean
  FROM cust_events e
  WHERE e.cust_id = s.cust_id
    AND e.data_date >= (SELECT min(sample_date) FROM sample_points) - INTERVAL 180 DAY
    AND e.data_date <= s.sample_date
) f
