-- Days from the last application (and last overdue one) before 2020-12-10, with its values.
WITH t AS (SELECT *, coalesce(try_strptime(create_time, '%Y-%m-%d %H:%M:%S'), try_strptime(create_time, '%Y-%m-%d')) AS ts FROM loan_orders WHERE coalesce(try_strptime(create_time, '%Y-%m-%d %H:%M:%S'), try_strptime(create_time, '%Y-%m-%d')) < TIMESTAMP '2020-12-10'),
last AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY uid ORDER BY ts DESC, order_no DESC) = 1),
od AS (SELECT uid, max(ts) AS ots FROM t WHERE has_overdue = 1 GROUP BY uid)
SELECT last.uid,
       CAST(floor((epoch_us(TIMESTAMP '2020-12-10') - epoch_us(last.ts)) / 86400000000.0) AS BIGINT) AS last_days,
       last.order_no AS last_order_no, last.application_amount AS last_amount,
       CAST(floor((epoch_us(TIMESTAMP '2020-12-10') - epoch_us(od.ots)) / 86400000000.0) AS BIGINT) AS overdue_last_days
FROM last LEFT JOIN od USING (uid)
