-- Month-to-date counts and amounts before 2020-12-10 and the same span a year earlier.
WITH t AS (SELECT *, coalesce(try_strptime(create_time, '%Y-%m-%d %H:%M:%S'), try_strptime(create_time, '%Y-%m-%d')) AS ts FROM loan_orders),
f AS (SELECT *, ts >= TIMESTAMP '2020-12-01' AND ts < TIMESTAMP '2020-12-10' AS cur,
              ts >= TIMESTAMP '2019-12-01' AND ts < TIMESTAMP '2019-12-10' AS prev FROM t)
SELECT uid, count(*) FILTER (WHERE cur) AS cur_orders,
       CAST(coalesce(sum(application_amount) FILTER (WHERE cur), 0) AS DOUBLE) AS cur_amount_sum,
       count(*) FILTER (WHERE prev) AS prev_orders,
       CAST(coalesce(sum(application_amount) FILTER (WHERE prev), 0) AS DOUBLE) AS prev_amount_sum
FROM f WHERE cur OR prev GROUP BY uid
