-- Numeric nulls get the column mean (as double), text nulls the most frequent value.
SELECT app_id,
       TARGET,
       coalesce(NAME_CONTRACT_TYPE, (SELECT NAME_CONTRACT_TYPE FROM credit_apps WHERE NAME_CONTRACT_TYPE IS NOT NULL GROUP BY NAME_CONTRACT_TYPE ORDER BY count(*) DESC, NAME_CONTRACT_TYPE LIMIT 1)) AS NAME_CONTRACT_TYPE,
       coalesce(CODE_GENDER, (SELECT CODE_GENDER FROM credit_apps WHERE CODE_GENDER IS NOT NULL GROUP BY CODE_GENDER ORDER BY count(*) DESC, CODE_GENDER LIMIT 1)) AS CODE_GENDER,
       coalesce(FLAG_OWN_CAR, (SELECT FLAG_OWN_CAR FROM credit_apps WHERE FLAG_OWN_CAR IS NOT NULL GROUP BY FLAG_OWN_CAR ORDER BY count(*) DESC, FLAG_OWN_CAR LIMIT 1)) AS FLAG_OWN_CAR,
       coalesce(CAST(CNT_CHILDREN AS DOUBLE), (SELECT CAST(avg(CNT_CHILDREN) AS DOUBLE) FROM credit_apps)) AS CNT_CHILDREN,
       coalesce(CAST(AMT_INCOME_TOTAL AS DOUBLE), (SELECT CAST(avg(AMT_INCOME_TOTAL) AS DOUBLE) FROM credit_apps)) AS AMT_INCOME_TOTAL,
       coalesce(CAST(AMT_CREDIT AS DOUBLE), (SELECT CAST(avg(AMT_CREDIT) AS DOUBLE) FROM credit_apps)) AS AMT_CREDIT,
       coalesce(CAST(AMT_ANNUITY AS DOUBLE), (SELECT CAST(avg(AMT_ANNUITY) AS DOUBLE) FROM credit_apps)) AS AMT_ANNUITY,
       coalesce(CAST(AMT_GOODS_PRICE AS DOUBLE), (SELECT CAST(avg(AMT_GOODS_PRICE) AS DOUBLE) FROM credit_apps)) AS AMT_GOODS_PRICE,
       coalesce(CAST(DAYS_BIRTH AS DOUBLE), (SELECT CAST(avg(DAYS_BIRTH) AS DOUBLE) FROM credit_apps)) AS DAYS_BIRTH,
       coalesce(CAST(DAYS_EMPLOYED AS DOUBLE), (SELECT CAST(avg(DAYS_EMPLOYED) AS DOUBLE) FROM credit_apps)) AS DAYS_EMPLOYED,
       coalesce(CAST(OWN_CAR_AGE AS DOUBLE), (SELECT CAST(avg(OWN_CAR_AGE) AS DOUBLE) FROM credit_apps)) AS OWN_CAR_AGE,
       coalesce(CAST(FLAG_MOBIL AS DOUBLE), (SELECT CAST(avg(FLAG_MOBIL) AS DOUBLE) FROM credit_apps)) AS FLAG_MOBIL,
       coalesce(CAST(FLAG_DOCUMENT_2 AS DOUBLE), (SELECT CAST(avg(FLAG_DOCUMENT_2) AS DOUBLE) FROM credit_apps)) AS FLAG_DOCUMENT_2,
       coalesce(OCCUPATION_TYPE, (SELECT OCCUPATION_TYPE FROM credit_apps WHERE OCCUPATION_TYPE IS NOT NULL GROUP BY OCCUPATION_TYPE ORDER BY count(*) DESC, OCCUPATION_TYPE LIMIT 1)) AS OCCUPATION_TYPE,
       coalesce(CAST(REGION_RATING_CLIENT AS DOUBLE), (SELECT CAST(avg(REGION_RATING_CLIENT) AS DOUBLE) FROM credit_apps)) AS REGION_RATING_CLIENT,
       coalesce(CAST(EXT_SOURCE_1 AS DOUBLE), (SELECT CAST(avg(EXT_SOURCE_1) AS DOUBLE) FROM credit_apps)) AS EXT_SOURCE_1,
       coalesce(CAST(EXT_SOURCE_2 AS DOUBLE), (SELECT CAST(avg(EXT_SOURCE_2) AS DOUBLE) FROM credit_apps)) AS EXT_SOURCE_2,
       coalesce(CAST(EXT_SOURCE_3 AS DOUBLE), (SELECT CAST(avg(EXT_SOURCE_3) AS DOUBLE) FROM credit_apps)) AS EXT_SOURCE_3,
       coalesce(CAST(APARTMENTS_AVG AS DOUBLE), (SELECT CAST(avg(APARTMENTS_AVG) AS DOUBLE) FROM credit_apps)) AS APARTMENTS_AVG,
       coalesce(CAST(APARTMENTS_MEDI AS DOUBLE), (SELECT CAST(avg(APARTMENTS_MEDI) AS DOUBLE) FROM credit_apps)) AS APARTMENTS_MEDI,
       coalesce(CAST(AMT_REQ_CREDIT_BUREAU_YEAR AS DOUBLE), (SELECT CAST(avg(AMT_REQ_CREDIT_BUREAU_YEAR) AS DOUBLE) FROM credit_apps)) AS AMT_REQ_CREDIT_BUREAU_YEAR,
       coalesce(CAST(NOISE_1 AS DOUBLE), (SELECT CAST(avg(NOISE_1) AS DOUBLE) FROM credit_apps)) AS NOISE_1
FROM credit_apps
