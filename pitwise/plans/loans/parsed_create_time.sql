-- create_time text parsed to a timestamp.
SELECT uid, order_no, coalesce(try_strptime(create_time, '%Y-%m-%d %H:%M:%S'), try_strptime(create_time, '%Y-%m-%d')) AS create_time FROM loan_orders
