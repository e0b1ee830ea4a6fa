-- Counts and amounts over 7, 90, 180 and 360 days before 2020-12-10.
WITH t AS (SELECT *, coalesce(try_strptime(create_time, '%Y-%m-%d %H:%M:%S'), try_strptime(create_time, '%Y-%m-%d')) AS ts FROM loan_orders WHERE coalesce(try_strptime(create_time, '%Y-%m-%d %H:%M:%S'), try_strptime(create_time, '%Y-%m-%d')) < TIMESTAMP '2020-12-10')
SELECT uid,
       count(*) FILTER (WHERE ts >= TIMESTAMP '2020-12-10' - INTERVAL 7 DAY) AS f_7D_orders,
       CAST(coalesce(sum(application_amount) FILTER (WHERE ts >= TIMESTAMP '2020-12-10' - INTERVAL 7 DAY), 0) AS DOUBLE) AS f_7D_amount_sum,
       avg(application_amount) FILTER (WHERE ts >= TIMESTAMP '2020-12-10' - INTERVAL 7 DAY) AS f_7D_amount_mean,
       max(application_amount) FILTER (WHERE ts >= TIMESTAMP '2020-12-10' - INTERVAL 7 DAY) AS f_7D_amount_max,
       count(*) FILTER (WHERE ts >= TIMESTAMP '2020-12-10' - INTERVAL 7 DAY AND has_overdue = 1) AS f_7D_overdue,
       count(*) FILTER (WHERE ts >= TIMESTAMP '2020-12-10' - INTERVAL 90 DAY) AS f_90D_orders,
       CAST(coalesce(sum(application_amount) FILTER (WHERE ts >= TIMESTAMP '2020-12-10' - INTERVAL 90 DAY), 0) AS DOUBLE) AS f_90D_amount_sum,
       avg(application_amount) FILTER (WHERE ts >= TIMESTAMP '2020-12-10' - INTERVAL 90 DAY) AS f_90D_amount_mean,
       max(application_amount) FILTER (WHERE ts >= TIMESTAMP '2020-12-10' - INTERVAL 90 DAY) AS f_90D_amount_max,
       count(*) FILTER (WHERE ts >= TIMESTAMP '2020-12-10' - INTERVAL 90 DAY AND has_overdue = 1) AS f_90D_overdue,
       count(*) FILTER (WHERE ts >= TIMESTAMP '2020-12-10' - INTERVAL 180 DAY) AS f_180D_orders,
       CAST(coalesce(sum(application_amount) FILTER (WHERE ts >= TIMESTAMP '2020-12-10' - INTERVAL 180 DAY), 0) AS DOUBLE) AS f_180D_amount_sum,
       avg(application_amount) FILTER (WHERE ts >= TIMESTAMP '2020-12-10' - INTERVAL 180 DAY) AS f_180D_amount_mean,
       max(application_amount) FILTER (WHERE ts >= TIMESTAMP '2020-12-10' - INTERVAL 180 DAY) AS f_180D_amount_max,
       count(*) FILTER (WHERE ts >= TIMESTAMP '2020-12-10' - INTERVAL 180 DAY AND has_overdue = 1) AS f_180D_overdue,
       count(*) FILTER (WHERE ts >= TIMESTAMP '2020-12-10' - INTERVAL 360 DAY) AS f_360D_orders,
       CAST(coalesce(sum(application_amount) FILTER (WHERE ts >= TIMESTAMP '2020-12-10' - INTERVAL 360 DAY), 0) AS DOUBLE) AS f_360D_amount_sum,
       avg(application_amount) FILTER (WHERE ts >= TIMESTAMP '2020-12-10' - INTERVAL 360 DAY) AS f_360D_amount_mean,
       max(application_amount) FILTER (WHERE ts >= TIMESTAMP '2020-12-10' - INTERVAL 360 DAY) AS f_360D_amount_max,
       count(*) FILTER (WHERE ts >= TIMESTAMP '2020-12-10' - INTERVAL 360 DAY AND has_overdue = 1) AS f_360D_overdue
FROM t GROUP BY uid
