-- create_time plus 7 days, plus/minus one month and plus one year, month ends clamped.
WITH t AS (SELECT uid, order_no, coalesce(try_strptime(create_time, '%Y-%m-%d %H:%M:%S'), try_strptime(create_time, '%Y-%m-%d')) AS c FROM loan_orders)
SELECT uid, order_no, c + INTERVAL 7 DAY AS plus_7d, c + INTERVAL 1 MONTH AS plus_1m, c + INTERVAL 1 YEAR AS plus_1y, c - INTERVAL 1 MONTH AS minus_1m FROM t
