-- Floored exact days from create_time to 2020-12-10, and that count / 30 and / 365.
WITH t AS (SELECT uid, order_no, CAST(floor((epoch_us(TIMESTAMP '2020-12-10 00:00:00') - epoch_us(coalesce(try_strptime(create_time, '%Y-%m-%d %H:%M:%S'), try_strptime(create_time, '%Y-%m-%d')))) / 86400000000.0) AS BIGINT) AS d FROM loan_orders)
SELECT uid, order_no, d AS diff_days, d / 30.0 AS diff_months, d / 365.0 AS diff_years FROM t
