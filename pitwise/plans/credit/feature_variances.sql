-- Population variance of each numeric feature, flagged at or below 0.
SELECT feature, variance, coalesce(variance <= 0, false) AS flagged FROM (
SELECT 'CNT_CHILDREN' AS feature, CASE WHEN min(CNT_CHILDREN) = max(CNT_CHILDREN) THEN 0.0 ELSE var_pop(CNT_CHILDREN) END AS variance FROM credit_apps
UNION ALL
SELECT 'AMT_INCOME_TOTAL' AS feature, CASE WHEN min(AMT_INCOME_TOTAL) = max(AMT_INCOME_TOTAL) THEN 0.0 ELSE var_pop(AMT_INCOME_TOTAL) END AS variance FROM credit_apps
UNION ALL
SELECT 'AMT_CREDIT' AS feature, CASE WHEN min(AMT_CREDIT) = max(AMT_CREDIT) THEN 0.0 ELSE var_pop(AMT_CREDIT) END AS variance FROM credit_apps
UNION ALL
SELECT 'AMT_ANNUITY' AS feature, CASE WHEN min(AMT_ANNUITY) = max(AMT_ANNUITY) THEN 0.0 ELSE var_pop(AMT_ANNUITY) END AS variance FROM credit_apps
UNION ALL
SELECT 'AMT_GOODS_PRICE' AS feature, CASE WHEN min(AMT_GOODS_PRICE) = max(AMT_GOODS_PRICE) THEN 0.0 ELSE var_pop(AMT_GOODS_PRICE) END AS variance FROM credit_apps
UNION ALL
SELECT 'DAYS_BIRTH' AS feature, CASE WHEN min(DAYS_BIRTH) = max(DAYS_BIRTH) THEN 0.0 ELSE var_pop(DAYS_BIRTH) END AS variance FROM credit_apps
UNION ALL
SELECT 'DAYS_EMPLOYED' AS feature, CASE WHEN min(DAYS_EMPLOYED) = max(DAYS_EMPLOYED) THEN 0.0 ELSE var_pop(DAYS_EMPLOYED) END AS variance FROM credit_apps
UNION ALL
SELECT 'OWN_CAR_AGE' AS feature, CASE WHEN min(OWN_CAR_AGE) = max(OWN_CAR_AGE) THEN 0.0 ELSE var_pop(OWN_CAR_AGE) END AS variance FROM credit_apps
UNION ALL
SELECT 'FLAG_MOBIL' AS feature, CASE WHEN min(FLAG_MOBIL) = max(FLAG_MOBIL) THEN 0.0 ELSE var_pop(FLAG_MOBIL) END AS variance FROM credit_apps
UNION ALL
SELECT 'FLAG_DOCUMENT_2' AS feature, CASE WHEN min(FLAG_DOCUMENT_2) = max(FLAG_DOCUMENT_2) THEN 0.0 ELSE var_pop(FLAG_DOCUMENT_2) END AS variance FROM credit_apps
UNION ALL
SELECT 'REGION_RATING_CLIENT' AS feature, CASE WHEN min(REGION_RATING_CLIENT) = max(REGION_RATING_CLIENT) THEN 0.0 ELSE var_pop(REGION_RATING_CLIENT) END AS variance FROM credit_apps
UNION ALL
SELECT 'EXT_SOURCE_1' AS feature, CASE WHEN min(EXT_SOURCE_1) = max(EXT_SOURCE_1) THEN 0.0 ELSE var_pop(EXT_SOURCE_1) END AS variance FROM credit_apps
UNION ALL
SELECT 'EXT_SOURCE_2' AS feature, CASE WHEN min(EXT_SOURCE_2) = max(EXT_SOURCE_2) THEN 0.0 ELSE var_pop(EXT_SOURCE_2) END AS variance FROM credit_apps
UNION ALL
SELECT 'EXT_SOURCE_3' AS feature, CASE WHEN min(EXT_SOURCE_3) = max(EXT_SOURCE_3) THEN 0.0 ELSE var_pop(EXT_SOURCE_3) END AS variance FROM credit_apps
UNION ALL
SELECT 'APARTMENTS_AVG' AS feature, CASE WHEN min(APARTMENTS_AVG) = max(APARTMENTS_AVG) THEN 0.0 ELSE var_pop(APARTMENTS_AVG) END AS variance FROM credit_apps
UNION ALL
SELECT 'APARTMENTS_MEDI' AS feature, CASE WHEN min(APARTMENTS_MEDI) = max(APARTMENTS_MEDI) THEN 0.0 ELSE var_pop(APARTMENTS_MEDI) END AS variance FROM credit_apps
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR' AS feature, CASE WHEN min(AMT_REQ_CREDIT_BUREAU_YEAR) = max(AMT_REQ_CREDIT_BUREAU_YEAR) THEN 0.0 ELSE var_pop(AMT_REQ_CREDIT_BUREAU_YEAR) END AS variance FROM credit_apps
UNION ALL
SELECT 'NOISE_1' AS feature, CASE WHEN min(NOISE_1) = max(NOISE_1) THEN 0.0 ELSE var_pop(NOISE_1) END AS variance FROM credit_apps
)
