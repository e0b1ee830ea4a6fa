-- Every event as a sample: count and val sum of the customer's events in the closed 7 days up to it.
SELECT s.*, f.*
FROM cust_events s,
LATERAL (
  SELECT count(e.cust_id) AS f_7D_val_count, CAST(coalesce(sum(e.val), 0) AS DOUBLE) AS f_7D_val_sum
  FROM cust_events e
  WHERE e.cust_id = s.cust_id
    AND e.data_date BETWEEN s.data_date - INTERVAL 7 DAY AND s.data_date
) f
