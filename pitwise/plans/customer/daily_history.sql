WITH customers AS (SELECT DISTINCT cust_id FROM cust_events WHERE cust_id IS NOT NULL),
days AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2022-08-07', DATE '2023-08-10', INTERVAL 1 DAY) AS g(d)),
reach AS (
  SELECT c.cust_id, d.day, e.val, e.cust_id IS NOT NULL AS hit, e.data_date >= d.day - INTERVAL 30 DAY AS w30, e.data_date >= d.day - INTERVAL 90 DAY AS w90
  FROM customers c CROSS JOIN days d
  LEFT JOIN cust_events e ON e.cust_id = c.cust_id AND e.data_date < d.day AND e.data_date >= d.day - INTERVAL 180 DAY
)
SELECT cust_id, day,
  count(*) FILTER (w30) AS f_30D_events, coalesce(sum(val) FILTER (w30), 0.0) AS f_30D_val_sum, avg(val) FILTER (w30) AS f_30D_val_mean, max(val) FILTER (w30) AS f_30D_val_max,
  count(*) FILTER (w90) AS f_90D_events, coalesce(sum(val) FILTER (w90), 0.0) AS f_90D_val_sum, avg(val) FILTER (w90) AS f_90D_val_mean, max(val) FILTER (w90) AS f_90D_val_max,
  count(*) FILTER (hit) AS f_180D_events, coalesce(sum(val), 0.0) AS f_180D_val_sum, avg(val) AS f_180D_val_mean, max(val) AS f_180D_val_max
FROM reach GROUP BY cust_id, day
