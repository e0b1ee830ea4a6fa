-- Pairwise crosses of SeniorCitizen, Partner, Dependents ('nan' for null), coded by first appearance.
WITH x AS (
  SELECT customerID,
         coalesce(Partner, 'nan') || '_' || coalesce(Dependents, 'nan') AS pd,
         coalesce(CAST(SeniorCitizen AS VARCHAR), 'nan') || '_' || coalesce(Dependents, 'nan') AS sd,
         coalesce(CAST(SeniorCitizen AS VARCHAR), 'nan') || '_' || coalesce(Partner, 'nan') AS sp
  FROM churn_accounts
),
pd AS (SELECT pd AS v, dense_rank() OVER (ORDER BY min(customerID)) - 1 AS code FROM x GROUP BY pd),
sd AS (SELECT sd AS v, dense_rank() OVER (ORDER BY min(customerID)) - 1 AS code FROM x GROUP BY sd),
sp AS (SELECT sp AS v, dense_rank() OVER (ORDER BY min(customerID)) - 1 AS code FROM x GROUP BY sp)
SELECT x.customerID, CAST(pd.code AS INTEGER) AS Partner_Dependents, CAST(sd.code AS INTEGER) AS SeniorCitizen_Dependents,
       CAST(sp.code AS INTEGER) AS SeniorCitizen_Partner
FROM x JOIN pd ON x.pd = pd.v JOIN sd ON x.sd = sd.v JOIN sp ON x.sp = sp.v
