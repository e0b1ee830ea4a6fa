-- Per application, the borrower's earlier applications in the half-open 30, 90 and 360 days before it.
WITH t AS (SELECT *, coalesce(try_strptime(create_time, '%Y-%m-%d %H:%M:%S'), try_strptime(create_time, '%Y-%m-%d')) AS ts FROM loan_orders)
SELECT s.uid, s.create_time, s.order_no, s.application_amount, s.has_overdue, s.week, f.*
FROM t s,
LATERAL (
  SELECT count(*) FILTER (WHERE e.ts >= s.ts - INTERVAL 30 DAY) AS f_30D_application_amount_count,
         coalesce(sum(e.application_amount) FILTER (WHERE e.ts >= s.ts - INTERVAL 30 DAY), 0) AS f_30D_application_amount_sum,
         avg(e.application_amount) FILTER (WHERE e.ts >= s.ts - INTERVAL 30 DAY) AS f_30D_application_amount_mean,
         count(*) FILTER (WHERE e.ts >= s.ts - INTERVAL 90 DAY) AS f_90D_application_amount_count,
         coalesce(sum(e.application_amount) FILTER (WHERE e.ts >= s.ts - INTERVAL 90 DAY), 0) AS f_90D_application_amount_sum,
         avg(e.application_amount) FILTER (WHERE e.ts >= s.ts - INTERVAL 90 DAY) AS f_90D_application_amount_mean,
         count(*) FILTER (WHERE e.ts >= s.ts - INTERVAL 360 DAY) AS f_360D_application_amount_count,
         coalesce(sum(e.application_amount) FILTER (WHERE e.ts >= s.ts - INTERVAL 360 DAY), 0) AS f_360D_application_amount_sum,
         avg(e.application_amount) FILTER (WHERE e.ts >= s.ts - INTERVAL 360 DAY) AS f_360D_application_amount_mean,
         CAST(coalesce(sum(CASE WHEN e.has_overdue = 1 THEN 1 ELSE 0 END) FILTER (WHERE e.ts >= s.ts - INTERVAL 30 DAY), 0) AS BIGINT) AS f_30D_overdue_sum,
         CAST(coalesce(sum(CASE WHEN e.has_overdue = 1 THEN 1 ELSE 0 END) FILTER (WHERE e.ts >= s.ts - INTERVAL 90 DAY), 0) AS BIGINT) AS f_90D_overdue_sum,
         CAST(coalesce(sum(CASE WHEN e.has_overdue = 1 THEN 1 ELSE 0 END) FILTER (WHERE e.ts >= s.ts - INTERVAL 360 DAY), 0) AS BIGINT) AS f_360D_overdue_sum
  FROM t e
  WHERE e.uid = s.uid AND e.ts < s.ts AND e.ts >= s.ts - INTERVAL 360 DAY
) f
