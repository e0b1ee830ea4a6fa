-- One cross of SeniorCitizen, Partner and Dependents ('nan' for null), coded by first appearance.
WITH x AS (
  SELECT customerID,
         coalesce(CAST(SeniorCitizen AS VARCHAR), 'nan') || '_' || coalesce(Partner, 'nan') || '_' || coalesce(Dependents, 'nan') AS v
  FROM churn_accounts
), codes AS (SELECT v, dense_rank() OVER (ORDER BY min(customerID)) - 1 AS code FROM x GROUP BY v)
SELECT x.customerID, CAST(codes.code AS INTEGER) AS SeniorCitizen_Partner_Dependents FROM x JOIN codes USING (v)
