-- Churn model input: numeric TotalCharges (blank is 0), 0/1 label, pairwise crosses as text, other columns as they are.
SELECT * EXCLUDE (Churn) REPLACE (coalesce(CAST(nullif(trim(TotalCharges), '') AS DOUBLE), 0.0) AS TotalCharges),
       CAST(CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END AS INTEGER) AS label,
       coalesce(Partner, 'nan') || '_' || coalesce(Dependents, 'nan') AS Partner_Dependents,
       coalesce(CAST(SeniorCitizen AS VARCHAR), 'nan') || '_' || coalesce(Dependents, 'nan') AS SeniorCitizen_Dependents,
       coalesce(CAST(SeniorCitizen AS VARCHAR), 'nan') || '_' || coalesce(Partner, 'nan') AS SeniorCitizen_Partner
FROM churn_accounts
