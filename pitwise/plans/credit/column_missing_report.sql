-- Null count and percentage (one decimal, halves to even) of each column with nulls, ranked.
WITH m AS (
SELECT 'app_id' AS column_name, count(*) FILTER (WHERE app_id IS NULL) AS missing_count, count(*) AS n FROM credit_apps
UNION ALL
SELECT 'TARGET' AS column_name, count(*) FILTER (WHERE TARGET IS NULL) AS missing_count, count(*) AS n FROM credit_apps
UNION ALL
SELECT 'NAME_CONTRACT_TYPE' AS column_name, count(*) FILTER (WHERE NAME_CONTRACT_TYPE IS NULL) AS missing_count, count(*) AS n FROM credit_apps
UNION ALL
SELECT 'CODE_GENDER' AS column_name, count(*) FILTER (WHERE CODE_GENDER IS NULL) AS missing_count, count(*) AS n FROM credit_apps
UNION ALL
SELECT 'FLAG_OWN_CAR' AS column_name, count(*) FILTER (WHERE FLAG_OWN_CAR IS NULL) AS missing_count, count(*) AS n FROM credit_apps
UNION ALL
SELECT 'CNT_CHILDREN' AS column_name, count(*) FILTER (WHERE CNT_CHILDREN IS NULL) AS missing_count, count(*) AS n FROM credit_apps
UNION ALL
SELECT 'AMT_INCOME_TOTAL' AS column_name, count(*) FILTER (WHERE AMT_INCOME_TOTAL IS NULL) AS missing_count, count(*) AS n FROM credit_apps
UNION ALL
SELECT 'AMT_CREDIT' AS column_name, count(*) FILTER (WHERE AMT_CREDIT IS NULL) AS missing_count, count(*) AS n FROM credit_apps
UNION ALL
SELECT 'AMT_ANNUITY' AS column_name, count(*) FILTER (WHERE AMT_ANNUITY IS NULL) AS missing_count, count(*) AS n FROM credit_apps
UNION ALL
SELECT 'AMT_GOODS_PRICE' AS column_name, count(*) FILTER (WHERE AMT_GOODS_PRICE IS NULL) AS missing_count, count(*) AS n FROM credit_apps
UNION ALL
SELECT 'DAYS_BIRTH' AS column_name, count(*) FILTER (WHERE DAYS_BIRTH IS NULL) AS missing_count, count(*) AS n FROM credit_apps
UNION ALL
SELECT 'DAYS_EMPLOYED' AS column_name, count(*) FILTER (WHERE DAYS_EMPLOYED IS NULL) AS missing_count, count(*) AS n FROM credit_apps
UNION ALL
SELECT 'OWN_CAR_AGE' AS column_name, count(*) FILTER (WHERE OWN_CAR_AGE IS NULL) AS missing_count, count(*) AS n FROM credit_apps
UNION ALL
SELECT 'FLAG_MOBIL' AS column_name, count(*) FILTER (WHERE FLAG_MOBIL IS NULL) AS missing_count, count(*) AS n FROM credit_apps
UNION ALL
SELECT 'FLAG_DOCUMENT_2' AS column_name, count(*) FILTER (WHERE FLAG_DOCUMENT_2 IS NULL) AS missing_count, count(*) AS n FROM credit_apps
UNION ALL
SELECT 'OCCUPATION_TYPE' AS column_name, count(*) FILTER (WHERE OCCUPATION_TYPE IS NULL) AS missing_count, count(*) AS n FROM credit_apps
UNION ALL
SELECT 'REGION_RATING_CLIENT' AS column_name, count(*) FILTER (WHERE REGION_RATING_CLIENT IS NULL) AS missing_count, count(*) AS n FROM credit_apps
UNION ALL
SELECT 'EXT_SOURCE_1' AS column_name, count(*) FILTER (WHERE EXT_SOURCE_1 IS NULL) AS missing_count, count(*) AS n FROM credit_apps
UNION ALL
SELECT 'EXT_SOURCE_2' AS column_name, count(*) FILTER (WHERE EXT_SOURCE_2 IS NULL) AS missing_count, count(*) AS n FROM credit_apps
UNION ALL
SELECT 'EXT_SOURCE_3' AS column_name, count(*) FILTER (WHERE EXT_SOURCE_3 IS NULL) AS missing_count, count(*) AS n FROM credit_apps
UNION ALL
SELECT 'APARTMENTS_AVG' AS column_name, count(*) FILTER (WHERE APARTMENTS_AVG IS NULL) AS missing_count, count(*) AS n FROM credit_apps
UNION ALL
SELECT 'APARTMENTS_MEDI' AS column_name, count(*) FILTER (WHERE APARTMENTS_MEDI IS NULL) AS missing_count, count(*) AS n FROM credit_apps
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR' AS column_name, count(*) FILTER (WHERE AMT_REQ_CREDIT_BUREAU_YEAR IS NULL) AS missing_count, count(*) AS n FROM credit_apps
UNION ALL
SELECT 'NOISE_1' AS column_name, count(*) FILTER (WHERE NOISE_1 IS NULL) AS missing_count, count(*) AS n FROM credit_apps
)
SELECT column_name, missing_count, round_even(100.0 * missing_count / n, 1) AS missing_pct,
       CAST(row_number() OVER (ORDER BY round_even(100.0 * missing_count / n, 1) DESC, column_name) AS INTEGER) AS rank
FROM m WHERE missing_count > 0
