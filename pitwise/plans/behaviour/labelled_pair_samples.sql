-- Labelled user-item samples of 2014-12-17 (train) and 2014-12-18 (valid) with behaviour counts.
WITH log AS (
  SELECT user_id, item_id, behavior_type,
         coalesce(try_strptime(time, '%Y-%m-%d %H'), try_strptime(time || ':00', '%Y-%m-%d %H:%M')) AS ts
  FROM behavior_log WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND time IS NOT NULL
), samples AS (
  SELECT DISTINCT CASE WHEN CAST(ts AS DATE) = DATE '2014-12-17' THEN 'train' ELSE 'valid' END AS split,
         user_id, item_id, CAST(CASE WHEN behavior_type = 4 THEN 1 ELSE 0 END AS INTEGER) AS label,
         CAST(CAST(ts AS DATE) AS TIMESTAMP) AS sample_date
  FROM log WHERE CAST(ts AS DATE) IN (DATE '2014-12-17', DATE '2014-12-18')
)
SELECT s.split, CAST(s.user_id AS VARCHAR) || '_' || CAST(s.item_id AS VARCHAR) AS user_item_id, s.user_id, s.item_id, s.label, s.sample_date, f.*
FROM samples s,
LATERAL (
  SELECT count(*) FILTER (WHERE l.behavior_type = 1 AND l.ts >= s.sample_date - INTERVAL 1 DAY) AS f_behavior_type1_1D_cnt_sum,
         count(*) FILTER (WHERE l.behavior_type = 2 AND l.ts >= s.sample_date - INTERVAL 1 DAY) AS f_behavior_type2_1D_cnt_sum,
         count(*) FILTER (WHERE l.behavior_type = 3 AND l.ts >= s.sample_date - INTERVAL 1 DAY) AS f_behavior_type3_1D_cnt_sum,
         count(*) FILTER (WHERE l.behavior_type = 4 AND l.ts >= s.sample_date - INTERVAL 1 DAY) AS f_behavior_type4_1D_cnt_sum,
         count(*) FILTER (WHERE l.behavior_type = 1 AND l.ts >= s.sample_date - INTERVAL 5 DAY) AS f_behavior_type1_5D_cnt_sum,
         count(*) FILTER (WHERE l.behavior_type = 2 AND l.ts >= s.sample_date - INTERVAL 5 DAY) AS f_behavior_type2_5D_cnt_sum,
         count(*) FILTER (WHERE l.behavior_type = 3 AND l.ts >= s.sample_date - INTERVAL 5 DAY) AS f_behavior_type3_5D_cnt_sum,
         count(*) FILTER (WHERE l.behavior_type = 4 AND l.ts >= s.sample_date - INTERVAL 5 DAY) AS f_behavior_type4_5D_cnt_sum,
         count(*) FILTER (WHERE l.behavior_type = 1 AND l.ts >= s.sample_date - INTERVAL 7 DAY) AS f_behavior_type1_7D_cnt_sum,
         count(*) FILTER (WHERE l.behavior_type = 2 AND l.ts >= s.sample_date - INTERVAL 7 DAY) AS f_behavior_type2_7D_cnt_sum,
         count(*) FILTER (WHERE l.behavior_type = 3 AND l.ts >= s.sample_date - INTERVAL 7 DAY) AS f_behavior_type3_7D_cnt_sum,
         count(*) FILTER (WHERE l.behavior_type = 4 AND l.ts >= s.sample_date - INTERVAL 7 DAY) AS f_behavior_type4_7D_cnt_sum,
         count(*) FILTER (WHERE l.behavior_type = 1 AND l.ts >= s.sample_date - INTERVAL 14 DAY) AS f_behavior_type1_14D_cnt_sum,
         count(*) FILTER (WHERE l.behavior_type = 2 AND l.ts >= s.sample_date - INTERVAL 14 DAY) AS f_behavior_type2_14D_cnt_sum,
         count(*) FILTER (WHERE l.behavior_type = 3 AND l.ts >= s.sample_date - INTERVAL 14 DAY) AS f_behavior_type3_14D_cnt_sum,
         count(*) FILTER (WHERE l.behavior_type = 4 AND l.ts >= s.sample_date - INTERVAL 14 DAY) AS f_behavior_type4_14D_cnt_sum,
         count(*) FILTER (WHERE l.behavior_type = 1 AND l.ts >= s.sample_date - INTERVAL 30 DAY) AS f_behavior_type1_30D_cnt_sum,
         count(*) FILTER (WHERE l.behavior_type = 2 AND l.ts >= s.sample_date - INTERVAL 30 DAY) AS f_behavior_type2_30D_cnt_sum,
         count(*) FILTER (WHERE l.behavior_type = 3 AND l.ts >= s.sample_date - INTERVAL 30 DAY) AS f_behavior_type3_30D_cnt_sum,
         count(*) FILTER (WHERE l.behavior_type = 4 AND l.ts >= s.sample_date - INTERVAL 30 DAY) AS f_behavior_type4_30D_cnt_sum
  FROM log l
  WHERE l.user_id = s.user_id AND l.item_id = s.item_id AND l.ts < s.sample_date AND l.ts >= s.sample_date - INTERVAL 30 DAY
) f
