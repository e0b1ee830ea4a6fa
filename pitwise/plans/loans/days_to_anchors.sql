-- Floored exact days and days / 30 from create_time to the anchors p1 and p2.
WITH t AS (SELECT uid, order_no,
  CAST(floor((epoch_us(TIMESTAMP '2022-03-25 23:21:52') - epoch_us(coalesce(try_strptime(create_time, '%Y-%m-%d %H:%M:%S'), try_strptime(create_time, '%Y-%m-%d')))) / 86400000000.0) AS BIGINT) AS d1,
  CAST(floor((epoch_us(TIMESTAMP '2022-02-15 08:51:02') - epoch_us(coalesce(try_strptime(create_time, '%Y-%m-%d %H:%M:%S'), try_strptime(create_time, '%Y-%m-%d')))) / 86400000000.0) AS BIGINT) AS d2
  FROM loan_orders)
SELECT uid, order_no, d1 AS create_time_diff_days_p1, d1 / 30.0 AS create_time_diff_months_p1, d2 AS create_time_diff_days_p2, d2 / 30.0 AS create_time_diff_months_p2 FROM t
