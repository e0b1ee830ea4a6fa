-- Rows of the customer's events in the closed 30-day window.
SELECT s.cust_id, s.prd_id, s.sample_date, s.label, f.*
FROM sample_points s,
LATERAL (
  SELECT count(*) AS f_30D_val_count
  FROM cust_events e
  WHERE e.cust_id = s.cust_id AND e.data_date BETWEEN s.sample_date - INTERVAL 30 DAY AND s.sample_date
) f
