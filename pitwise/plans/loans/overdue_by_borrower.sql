-- Per borrower with an overdue application: count and amount sum.
SELECT uid, count(*) AS n, sum(application_amount) AS amount FROM loan_orders WHERE has_overdue = 1 GROUP BY uid
