-- Month start (time kept), quarter and year starts (midnight) and the quarter.
WITH t AS (SELECT uid, order_no, coalesce(try_strptime(create_time, '%Y-%m-%d %H:%M:%S'), try_strptime(create_time, '%Y-%m-%d')) AS create_time FROM loan_orders)
SELECT uid, order_no, create_time,
       create_time - to_days(CAST(day(create_time) - 1 AS INTEGER)) AS month_start,
       CAST(date_trunc('quarter', create_time) AS TIMESTAMP) AS quarter_start,
       CAST(date_trunc('year', create_time) AS TIMESTAMP) AS year_start,
       CAST(quarter(create_time) AS INTEGER) AS quarter
FROM t
