-- Every feature's nulls get its most frequent value, ties to the smallest.
SELECT app_id,
       TARGET,
       coalesce(NAME_CONTRACT_TYPE, (SELECT NAME_CONTRACT_TYPE FROM credit_apps WHERE NAME_CONTRACT_TYPE IS NOT NULL GROUP BY NAME_CONTRACT_TYPE ORDER BY count(*) DESC, NAME_CONTRACT_TYPE LIMIT 1)) AS NAME_CONTRACT_TYPE,
       coalesce(CODE_GENDER, (SELECT CODE_GENDER FROM credit_apps WHERE CODE_GENDER IS NOT NULL GROUP BY CODE_GENDER ORDER BY count(*) DESC, CODE_GENDER LIMIT 1)) AS CODE_GENDER,
       coalesce(FLAG_OWN_CAR, (SELECT FLAG_OWN_CAR FROM credit_apps WHERE FLAG_OWN_CAR IS NOT NULL GROUP BY FLAG_OWN_CAR ORDER BY count(*) DESC, FLAG_OWN_CAR LIMIT 1)) AS FLAG_OWN_CAR,
       coalesce(CNT_CHILDREN, (SELECT CNT_CHILDREN FROM credit_apps WHERE CNT_CHILDREN IS NOT NULL GROUP BY CNT_CHILDREN ORDER BY count(*) DESC, CNT_CHILDREN LIMIT 1)) AS CNT_CHILDREN,
       coalesce(AMT_INCOME_TOTAL, (SELECT AMT_INCOME_TOTAL FROM credit_apps WHERE AMT_INCOME_TOTAL IS NOT NULL GROUP BY AMT_INCOME_TOTAL ORDER BY count(*) DESC, AMT_INCOME_TOTAL LIMIT 1)) AS AMT_INCOME_TOTAL,
       coalesce(AMT_CREDIT, (SELECT AMT_CREDIT FROM credit_apps WHERE AMT_CREDIT IS NOT NULL GROUP BY AMT_CREDIT ORDER BY count(*) DESC, AMT_CREDIT LIMIT 1)) AS AMT_CREDIT,
       coalesce(AMT_ANNUITY, (SELECT AMT_ANNUITY FROM credit_apps WHERE AMT_ANNUITY IS NOT NULL GROUP BY AMT_ANNUITY ORDER BY count(*) DESC, AMT_ANNUITY LIMIT 1)) AS AMT_ANNUITY,
       coalesce(AMT_GOODS_PRICE, (SELECT AMT_GOODS_PRICE FROM credit_apps WHERE AMT_GOODS_PRICE IS NOT NULL GROUP BY AMT_GOODS_PRICE ORDER BY count(*) DESC, AMT_GOODS_PRICE LIMIT 1)) AS AMT_GOODS_PRICE,
       coalesce(DAYS_BIRTH, (SELECT DAYS_BIRTH FROM credit_apps WHERE DAYS_BIRTH IS NOT NULL GROUP BY DAYS_BIRTH ORDER BY count(*) DESC, DAYS_BIRTH LIMIT 1)) AS DAYS_BIRTH,
       coalesce(DAYS_EMPLOYED, (SELECT DAYS_EMPLOYED FROM credit_apps WHERE DAYS_EMPLOYED IS NOT NULL GROUP BY DAYS_EMPLOYED ORDER BY count(*) DESC, DAYS_EMPLOYED LIMIT 1)) AS DAYS_EMPLOYED,
       coalesce(OWN_CAR_AGE, (SELECT OWN_CAR_AGE FROM credit_apps WHERE OWN_CAR_AGE IS NOT NULL GROUP BY OWN_CAR_AGE ORDER BY count(*) DESC, OWN_CAR_AGE LIMIT 1)) AS OWN_CAR_AGE,
       coalesce(FLAG_MOBIL, (SELECT FLAG_MOBIL FROM credit_apps WHERE FLAG_MOBIL IS NOT NULL GROUP BY FLAG_MOBIL ORDER BY count(*) DESC, FLAG_MOBIL LIMIT 1)) AS FLAG_MOBIL,
       coalesce(FLAG_DOCUMENT_2, (SELECT FLAG_DOCUMENT_2 FROM credit_apps WHERE FLAG_DOCUMENT_2 IS NOT NULL GROUP BY FLAG_DOCUMENT_2 ORDER BY count(*) DESC, FLAG_DOCUMENT_2 LIMIT 1)) AS FLAG_DOCUMENT_2,
       coalesce(OCCUPATION_TYPE, (SELECT OCCUPATION_TYPE FROM credit_apps WHERE OCCUPATION_TYPE IS NOT NULL GROUP BY OCCUPATION_TYPE ORDER BY count(*) DESC, OCCUPATION_TYPE LIMIT 1)) AS OCCUPATION_TYPE,
       coalesce(REGION_RATING_CLIENT, (SELECT REGION_RATING_CLIENT FROM credit_apps WHERE REGION_RATING_CLIENT IS NOT NULL GROUP BY REGION_RATING_CLIENT ORDER BY count(*) DESC, REGION_RATING_CLIENT LIMIT 1)) AS REGION_RATING_CLIENT,
       coalesce(EXT_SOURCE_1, (SELECT EXT_SOURCE_1 FROM credit_apps WHERE EXT_SOURCE_1 IS NOT NULL GROUP BY EXT_SOURCE_1 ORDER BY count(*) DESC, EXT_SOURCE_1 LIMIT 1)) AS EXT_SOURCE_1,
       coalesce(EXT_SOURCE_2, (SELECT EXT_SOURCE_2 FROM credit_apps WHERE EXT_SOURCE_2 IS NOT NULL GROUP BY EXT_SOURCE_2 ORDER BY count(*) DESC, EXT_SOURCE_2 LIMIT 1)) AS EXT_SOURCE_2,
       coalesce(EXT_SOURCE_3, (SELECT EXT_SOURCE_3 FROM credit_apps WHERE EXT_SOURCE_3 IS NOT NULL GROUP BY EXT_SOURCE_3 ORDER BY count(*) DESC, EXT_SOURCE_3 LIMIT 1)) AS EXT_SOURCE_3,
       coalesce(APARTMENTS_AVG, (SELECT APARTMENTS_AVG FROM credit_apps WHERE APARTMENTS_AVG IS NOT NULL GROUP BY APARTMENTS_AVG ORDER BY count(*) DESC, APARTMENTS_AVG LIMIT 1)) AS APARTMENTS_AVG,
       coalesce(APARTMENTS_MEDI, (SELECT APARTMENTS_MEDI FROM credit_apps WHERE APARTMENTS_MEDI IS NOT NULL GROUP BY APARTMENTS_MEDI ORDER BY count(*) DESC, APARTMENTS_MEDI LIMIT 1)) AS APARTMENTS_MEDI,
       coalesce(AMT_REQ_CREDIT_BUREAU_YEAR, (SELECT AMT_REQ_CREDIT_BUREAU_YEAR FROM credit_apps WHERE AMT_REQ_CREDIT_BUREAU_YEAR IS NOT NULL GROUP BY AMT_REQ_CREDIT_BUREAU_YEAR ORDER BY count(*) DESC, AMT_REQ_CREDIT_BUREAU_YEAR LIMIT 1)) AS AMT_REQ_CREDIT_BUREAU_YEAR,
       coalesce(NOISE_1, (SELECT NOISE_1 FROM credit_apps WHERE NOISE_1 IS NOT NULL GROUP BY NOISE_1 ORDER BY count(*) DESC, NOISE_1 LIMIT 1)) AS NOISE_1
FROM credit_apps
