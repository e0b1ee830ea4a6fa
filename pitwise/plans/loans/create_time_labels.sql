-- Day and year-month labels of create_time.
SELECT uid, order_no, substr(create_time, 1, 10) AS time_day, substr(create_time, 1, 7) AS year_month FROM loan_orders
