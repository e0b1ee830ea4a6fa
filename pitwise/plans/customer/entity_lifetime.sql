-- Whole-history aggregates of the customer, future events included.
SELECT s.cust_id, s.prd_id, s.sample_date, s.label, f.*
FROM sample_points s,
LATERAL (
  SELECT count(*) AS f_life_val_count, coalesce(sum(e.val), 0) AS f_life_val_sum, avg(e.val) AS f_life_val_mean, CAST(coalesce(sum(e.cnt), 0) AS BIGINT) AS f_life_cnt_sum
  FROM cust_events e
  WHERE e.cust_id = s.cust_id AND TRUE
) f
