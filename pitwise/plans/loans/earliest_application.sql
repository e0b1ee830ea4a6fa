-- Each borrower's earliest application; ties by smallest order_no.
SELECT uid, create_time, order_no, application_amount, has_overdue, week FROM loan_orders
QUALIFY row_number() OVER (PARTITION BY uid ORDER BY coalesce(try_strptime(create_time, '%Y-%m-%d %H:%M:%S'), try_strptime(create_time, '%Y-%m-%d')) ASC NULLS FIRST, order_no ASC NULLS FIRST) = 1
