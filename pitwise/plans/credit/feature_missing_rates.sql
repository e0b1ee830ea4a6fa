-- Every feature's unrounded missing rate, flagged above 0.6.
SELECT feature, missing_rate, missing_rate > 0.6 AS flagged FROM (
SELECT 0 AS pos, 'NAME_CONTRACT_TYPE' AS feature, avg(CASE WHEN NAME_CONTRACT_TYPE IS NULL THEN 1.0 ELSE 0.0 END) AS missing_rate FROM credit_apps
UNION ALL
SELECT 1 AS pos, 'CODE_GENDER' AS feature, avg(CASE WHEN CODE_GENDER IS NULL THEN 1.0 ELSE 0.0 END) AS missing_rate FROM credit_apps
UNION ALL
SELECT 2 AS pos, 'FLAG_OWN_CAR' AS feature, avg(CASE WHEN FLAG_OWN_CAR IS NULL THEN 1.0 ELSE 0.0 END) AS missing_rate FROM credit_apps
UNION ALL
SELECT 3 AS pos, 'CNT_CHILDREN' AS feature, avg(CASE WHEN CNT_CHILDREN IS NULL THEN 1.0 ELSE 0.0 END) AS missing_rate FROM credit_apps
UNION ALL
SELECT 4 AS pos, 'AMT_INCOME_TOTAL' AS feature, avg(CASE WHEN AMT_INCOME_TOTAL IS NULL THEN 1.0 ELSE 0.0 END) AS missing_rate FROM credit_apps
UNION ALL
SELECT 5 AS pos, 'AMT_CREDIT' AS feature, avg(CASE WHEN AMT_CREDIT IS NULL THEN 1.0 ELSE 0.0 END) AS missing_rate FROM credit_apps
UNION ALL
SELECT 6 AS pos, 'AMT_ANNUITY' AS feature, avg(CASE WHEN AMT_ANNUITY IS NULL THEN 1.0 ELSE 0.0 END) AS missing_rate FROM credit_apps
UNION ALL
SELECT 7 AS pos, 'AMT_GOODS_PRICE' AS feature, avg(CASE WHEN AMT_GOODS_PRICE IS NULL THEN 1.0 ELSE 0.0 END) AS missing_rate FROM credit_apps
UNION ALL
SELECT 8 AS pos, 'DAYS_BIRTH' AS feature, avg(CASE WHEN DAYS_BIRTH IS NULL THEN 1.0 ELSE 0.0 END) AS missing_rate FROM credit_apps
UNION ALL
SELECT 9 AS pos, 'DAYS_EMPLOYED' AS feature, avg(CASE WHEN DAYS_EMPLOYED IS NULL THEN 1.0 ELSE 0.0 END) AS missing_rate FROM credit_apps
UNION ALL
SELECT 10 AS pos, 'OWN_CAR_AGE' AS feature, avg(CASE WHEN OWN_CAR_AGE IS NULL THEN 1.0 ELSE 0.0 END) AS missing_rate FROM credit_apps
UNION ALL
SELECT 11 AS pos, 'FLAG_MOBIL' AS feature, avg(CASE WHEN FLAG_MOBIL IS NULL THEN 1.0 ELSE 0.0 END) AS missing_rate FROM credit_apps
UNION ALL
SELECT 12 AS pos, 'FLAG_DOCUMENT_2' AS feature, avg(CASE WHEN FLAG_DOCUMENT_2 IS NULL THEN 1.0 ELSE 0.0 END) AS missing_rate FROM credit_apps
UNION ALL
SELECT 13 AS pos, 'OCCUPATION_TYPE' AS feature, avg(CASE WHEN OCCUPATION_TYPE IS NULL THEN 1.0 ELSE 0.0 END) AS missing_rate FROM credit_apps
UNION ALL
SELECT 14 AS pos, 'REGION_RATING_CLIENT' AS feature, avg(CASE WHEN REGION_RATING_CLIENT IS NULL THEN 1.0 ELSE 0.0 END) AS missing_rate FROM credit_apps
UNION ALL
SELECT 15 AS pos, 'EXT_SOURCE_1' AS feature, avg(CASE WHEN EXT_SOURCE_1 IS NULL THEN 1.0 ELSE 0.0 END) AS missing_rate FROM credit_apps
UNION ALL
SELECT 16 AS pos, 'EXT_SOURCE_2' AS feature, avg(CASE WHEN EXT_SOURCE_2 IS NULL THEN 1.0 ELSE 0.0 END) AS missing_rate FROM credit_apps
UNION ALL
SELECT 17 AS pos, 'EXT_SOURCE_3' AS feature, avg(CASE WHEN EXT_SOURCE_3 IS NULL THEN 1.0 ELSE 0.0 END) AS missing_rate FROM credit_apps
UNION ALL
SELECT 18 AS pos, 'APARTMENTS_AVG' AS feature, avg(CASE WHEN APARTMENTS_AVG IS NULL THEN 1.0 ELSE 0.0 END) AS missing_rate FROM credit_apps
UNION ALL
SELECT 19 AS pos, 'APARTMENTS_MEDI' AS feature, avg(CASE WHEN APARTMENTS_MEDI IS NULL THEN 1.0 ELSE 0.0 END) AS missing_rate FROM credit_apps
UNION ALL
SELECT 20 AS pos, 'AMT_REQ_CREDIT_BUREAU_YEAR' AS feature, avg(CASE WHEN AMT_REQ_CREDIT_BUREAU_YEAR IS NULL THEN 1.0 ELSE 0.0 END) AS missing_rate FROM credit_apps
UNION ALL
SELECT 21 AS pos, 'NOISE_1' AS feature, avg(CASE WHEN NOISE_1 IS NULL THEN 1.0 ELSE 0.0 END) AS missing_rate FROM credit_apps
)
