-- Contract, InternetService and PaymentMethod coded from 0 by first appearance in customerID order.
WITH c AS (SELECT value, dense_rank() OVER (ORDER BY first_id) - 1 AS code FROM (SELECT Contract AS value, min(customerID) AS first_id FROM churn_accounts WHERE Contract IS NOT NULL GROUP BY 1)),
     i AS (SELECT value, dense_rank() OVER (ORDER BY first_id) - 1 AS code FROM (SELECT InternetService AS value, min(customerID) AS first_id FROM churn_accounts WHERE InternetService IS NOT NULL GROUP BY 1)),
     p AS (SELECT value, dense_rank() OVER (ORDER BY first_id) - 1 AS code FROM (SELECT PaymentMethod AS value, min(customerID) AS first_id FROM churn_accounts WHERE PaymentMethod IS NOT NULL GROUP BY 1))
SELECT a.customerID,
       CAST(coalesce(c.code, -1) AS INTEGER) AS Contract,
       CAST(coalesce(i.code, -1) AS INTEGER) AS InternetService,
       CAST(coalesce(p.code, -1) AS INTEGER) AS PaymentMethod
FROM churn_accounts a
LEFT JOIN c ON a.Contract = c.value
LEFT JOIN i ON a.InternetService = i.value
LEFT JOIN p ON a.PaymentMethod = p.value
