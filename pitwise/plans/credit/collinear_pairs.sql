-- Numeric feature pairs (a before b) with |Pearson r| > 0.975 on pairwise-complete rows.
SELECT * FROM (
SELECT 'AMT_INCOME_TOTAL' AS drop_feature, 'CNT_CHILDREN' AS corr_feature, corr(CNT_CHILDREN, AMT_INCOME_TOTAL) AS corr_value FROM credit_apps
UNION ALL
SELECT 'AMT_CREDIT' AS drop_feature, 'CNT_CHILDREN' AS corr_feature, corr(CNT_CHILDREN, AMT_CREDIT) AS corr_value FROM credit_apps
UNION ALL
SELECT 'AMT_ANNUITY' AS drop_feature, 'CNT_CHILDREN' AS corr_feature, corr(CNT_CHILDREN, AMT_ANNUITY) AS corr_value FROM credit_apps
UNION ALL
SELECT 'AMT_GOODS_PRICE' AS drop_feature, 'CNT_CHILDREN' AS corr_feature, corr(CNT_CHILDREN, AMT_GOODS_PRICE) AS corr_value FROM credit_apps
UNION ALL
SELECT 'DAYS_BIRTH' AS drop_feature, 'CNT_CHILDREN' AS corr_feature, corr(CNT_CHILDREN, DAYS_BIRTH) AS corr_value FROM credit_apps
UNION ALL
SELECT 'DAYS_EMPLOYED' AS drop_feature, 'CNT_CHILDREN' AS corr_feature, corr(CNT_CHILDREN, DAYS_EMPLOYED) AS corr_value FROM credit_apps
UNION ALL
SELECT 'OWN_CAR_AGE' AS drop_feature, 'CNT_CHILDREN' AS corr_feature, corr(CNT_CHILDREN, OWN_CAR_AGE) AS corr_value FROM credit_apps
UNION ALL
SELECT 'FLAG_MOBIL' AS drop_feature, 'CNT_CHILDREN' AS corr_feature, corr(CNT_CHILDREN, FLAG_MOBIL) AS corr_value FROM credit_apps
UNION ALL
SELECT 'FLAG_DOCUMENT_2' AS drop_feature, 'CNT_CHILDREN' AS corr_feature, corr(CNT_CHILDREN, FLAG_DOCUMENT_2) AS corr_value FROM credit_apps
UNION ALL
SELECT 'REGION_RATING_CLIENT' AS drop_feature, 'CNT_CHILDREN' AS corr_feature, corr(CNT_CHILDREN, REGION_RATING_CLIENT) AS corr_value FROM credit_apps
UNION ALL
SELECT 'EXT_SOURCE_1' AS drop_feature, 'CNT_CHILDREN' AS corr_feature, corr(CNT_CHILDREN, EXT_SOURCE_1) AS corr_value FROM credit_apps
UNION ALL
SELECT 'EXT_SOURCE_2' AS drop_feature, 'CNT_CHILDREN' AS corr_feature, corr(CNT_CHILDREN, EXT_SOURCE_2) AS corr_value FROM credit_apps
UNION ALL
SELECT 'EXT_SOURCE_3' AS drop_feature, 'CNT_CHILDREN' AS corr_feature, corr(CNT_CHILDREN, EXT_SOURCE_3) AS corr_value FROM credit_apps
UNION ALL
SELECT 'APARTMENTS_AVG' AS drop_feature, 'CNT_CHILDREN' AS corr_feature, corr(CNT_CHILDREN, APARTMENTS_AVG) AS corr_value FROM credit_apps
UNION ALL
SELECT 'APARTMENTS_MEDI' AS drop_feature, 'CNT_CHILDREN' AS corr_feature, corr(CNT_CHILDREN, APARTMENTS_MEDI) AS corr_value FROM credit_apps
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR' AS drop_feature, 'CNT_CHILDREN' AS corr_feature, corr(CNT_CHILDREN, AMT_REQ_CREDIT_BUREAU_YEAR) AS corr_value FROM credit_apps
UNION ALL
SELECT 'NOISE_1' AS drop_feature, 'CNT_CHILDREN' AS corr_feature, corr(CNT_CHILDREN, NOISE_1) AS corr_value FROM credit_apps
UNION ALL
SELECT 'AMT_CREDIT' AS drop_feature, 'AMT_INCOME_TOTAL' AS corr_feature, corr(AMT_INCOME_TOTAL, AMT_CREDIT) AS corr_value FROM credit_apps
UNION ALL
SELECT 'AMT_ANNUITY' AS drop_feature, 'AMT_INCOME_TOTAL' AS corr_feature, corr(AMT_INCOME_TOTAL, AMT_ANNUITY) AS corr_value FROM credit_apps
UNION ALL
SELECT 'AMT_GOODS_PRICE' AS drop_feature, 'AMT_INCOME_TOTAL' AS corr_feature, corr(AMT_INCOME_TOTAL, AMT_GOODS_PRICE) AS corr_value FROM credit_apps
UNION ALL
SELECT 'DAYS_BIRTH' AS drop_feature, 'AMT_INCOME_TOTAL' AS corr_feature, corr(AMT_INCOME_TOTAL, DAYS_BIRTH) AS corr_value FROM credit_apps
UNION ALL
SELECT 'DAYS_EMPLOYED' AS drop_feature, 'AMT_INCOME_TOTAL' AS corr_feature, corr(AMT_INCOME_TOTAL, DAYS_EMPLOYED) AS corr_value FROM credit_apps
UNION ALL
SELECT 'OWN_CAR_AGE' AS drop_feature, 'AMT_INCOME_TOTAL' AS corr_feature, corr(AMT_INCOME_TOTAL, OWN_CAR_AGE) AS corr_value FROM credit_apps
UNION ALL
SELECT 'FLAG_MOBIL' AS drop_feature, 'AMT_INCOME_TOTAL' AS corr_feature, corr(AMT_INCOME_TOTAL, FLAG_MOBIL) AS corr_value FROM credit_apps
UNION ALL
SELECT 'FLAG_DOCUMENT_2' AS drop_feature, 'AMT_INCOME_TOTAL' AS corr_feature, corr(AMT_INCOME_TOTAL, FLAG_DOCUMENT_2) AS corr_value FROM credit_apps
UNION ALL
SELECT 'REGION_RATING_CLIENT' AS drop_feature, 'AMT_INCOME_TOTAL' AS corr_feature, corr(AMT_INCOME_TOTAL, REGION_RATING_CLIENT) AS corr_value FROM credit_apps
UNION ALL
SELECT 'EXT_SOURCE_1' AS drop_feature, 'AMT_INCOME_TOTAL' AS corr_feature, corr(AMT_INCOME_TOTAL, EXT_SOURCE_1) AS corr_value FROM credit_apps
UNION ALL
SELECT 'EXT_SOURCE_2' AS drop_feature, 'AMT_INCOME_TOTAL' AS corr_feature, corr(AMT_INCOME_TOTAL, EXT_SOURCE_2) AS corr_value FROM credit_apps
UNION ALL
SELECT 'EXT_SOURCE_3' AS drop_feature, 'AMT_INCOME_TOTAL' AS corr_feature, corr(AMT_INCOME_TOTAL, EXT_SOURCE_3) AS corr_value FROM credit_apps
UNION ALL
SELECT 'APARTMENTS_AVG' AS drop_feature, 'AMT_INCOME_TOTAL' AS corr_feature, corr(AMT_INCOME_TOTAL, APARTMENTS_AVG) AS corr_value FROM credit_apps
UNION ALL
SELECT 'APARTMENTS_MEDI' AS drop_feature, 'AMT_INCOME_TOTAL' AS corr_feature, corr(AMT_INCOME_TOTAL, APARTMENTS_MEDI) AS corr_value FROM credit_apps
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR' AS drop_feature, 'AMT_INCOME_TOTAL' AS corr_feature, corr(AMT_INCOME_TOTAL, AMT_REQ_CREDIT_BUREAU_YEAR) AS corr_value FROM credit_apps
UNION ALL
SELECT 'NOISE_1' AS drop_feature, 'AMT_INCOME_TOTAL' AS corr_feature, corr(AMT_INCOME_TOTAL, NOISE_1) AS corr_value FROM credit_apps
UNION ALL
SELECT 'AMT_ANNUITY' AS drop_feature, 'AMT_CREDIT' AS corr_feature, corr(AMT_CREDIT, AMT_ANNUITY) AS corr_value FROM credit_apps
UNION ALL
SELECT 'AMT_GOODS_PRICE' AS drop_feature, 'AMT_CREDIT' AS corr_feature, corr(AMT_CREDIT, AMT_GOODS_PRICE) AS corr_value FROM credit_apps
UNION ALL
SELECT 'DAYS_BIRTH' AS drop_feature, 'AMT_CREDIT' AS corr_feature, corr(AMT_CREDIT, DAYS_BIRTH) AS corr_value FROM credit_apps
UNION ALL
SELECT 'DAYS_EMPLOYED' AS drop_feature, 'AMT_CREDIT' AS corr_feature, corr(AMT_CREDIT, DAYS_EMPLOYED) AS corr_value FROM credit_apps
UNION ALL
SELECT 'OWN_CAR_AGE' AS drop_feature, 'AMT_CREDIT' AS corr_feature, corr(AMT_CREDIT, OWN_CAR_AGE) AS corr_value FROM credit_apps
UNION ALL
SELECT 'FLAG_MOBIL' AS drop_feature, 'AMT_CREDIT' AS corr_feature, corr(AMT_CREDIT, FLAG_MOBIL) AS corr_value FROM credit_apps
UNION ALL
SELECT 'FLAG_DOCUMENT_2' AS drop_feature, 'AMT_CREDIT' AS corr_feature, corr(AMT_CREDIT, FLAG_DOCUMENT_2) AS corr_value FROM credit_apps
UNION ALL
SELECT 'REGION_RATING_CLIENT' AS drop_feature, 'AMT_CREDIT' AS corr_feature, corr(AMT_CREDIT, REGION_RATING_CLIENT) AS corr_value FROM credit_apps
UNION ALL
SELECT 'EXT_SOURCE_1' AS drop_feature, 'AMT_CREDIT' AS corr_feature, corr(AMT_CREDIT, EXT_SOURCE_1) AS corr_value FROM credit_apps
UNION ALL
SELECT 'EXT_SOURCE_2' AS drop_feature, 'AMT_CREDIT' AS corr_feature, corr(AMT_CREDIT, EXT_SOURCE_2) AS corr_value FROM credit_apps
UNION ALL
SELECT 'EXT_SOURCE_3' AS drop_feature, 'AMT_CREDIT' AS corr_feature, corr(AMT_CREDIT, EXT_SOURCE_3) AS corr_value FROM credit_apps
UNION ALL
SELECT 'APARTMENTS_AVG' AS drop_feature, 'AMT_CREDIT' AS corr_feature, corr(AMT_CREDIT, APARTMENTS_AVG) AS corr_value FROM credit_apps
UNION ALL
SELECT 'APARTMENTS_MEDI' AS drop_feature, 'AMT_CREDIT' AS corr_feature, corr(AMT_CREDIT, APARTMENTS_MEDI) AS corr_value FROM credit_apps
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR' AS drop_feature, 'AMT_CREDIT' AS corr_feature, corr(AMT_CREDIT, AMT_REQ_CREDIT_BUREAU_YEAR) AS corr_value FROM credit_apps
UNION ALL
SELECT 'NOISE_1' AS drop_feature, 'AMT_CREDIT' AS corr_feature, corr(AMT_CREDIT, NOISE_1) AS corr_value FROM credit_apps
UNION ALL
SELECT 'AMT_GOODS_PRICE' AS drop_feature, 'AMT_ANNUITY' AS corr_feature, corr(AMT_ANNUITY, AMT_GOODS_PRICE) AS corr_value FROM credit_apps
UNION ALL
SELECT 'DAYS_BIRTH' AS drop_feature, 'AMT_ANNUITY' AS corr_feature, corr(AMT_ANNUITY, DAYS_BIRTH) AS corr_value FROM credit_apps
UNION ALL
SELECT 'DAYS_EMPLOYED' AS drop_feature, 'AMT_ANNUITY' AS corr_feature, corr(AMT_ANNUITY, DAYS_EMPLOYED) AS corr_value FROM credit_apps
UNION ALL
SELECT 'OWN_CAR_AGE' AS drop_feature, 'AMT_ANNUITY' AS corr_feature, corr(AMT_ANNUITY, OWN_CAR_AGE) AS corr_value FROM credit_apps
UNION ALL
SELECT 'FLAG_MOBIL' AS drop_feature, 'AMT_ANNUITY' AS corr_feature, corr(AMT_ANNUITY, FLAG_MOBIL) AS corr_value FROM credit_apps
UNION ALL
SELECT 'FLAG_DOCUMENT_2' AS drop_feature, 'AMT_ANNUITY' AS corr_feature, corr(AMT_ANNUITY, FLAG_DOCUMENT_2) AS corr_value FROM credit_apps
UNION ALL
SELECT 'REGION_RATING_CLIENT' AS drop_feature, 'AMT_ANNUITY' AS corr_feature, corr(AMT_ANNUITY, REGION_RATING_CLIENT) AS corr_value FROM credit_apps
UNION ALL
SELECT 'EXT_SOURCE_1' AS drop_feature, 'AMT_ANNUITY' AS corr_feature, corr(AMT_ANNUITY, EXT_SOURCE_1) AS corr_value FROM credit_apps
UNION ALL
SELECT 'EXT_SOURCE_2' AS drop_feature, 'AMT_ANNUITY' AS corr_feature, corr(AMT_ANNUITY, EXT_SOURCE_2) AS corr_value FROM credit_apps
UNION ALL
SELECT 'EXT_SOURCE_3' AS drop_feature, 'AMT_ANNUITY' AS corr_feature, corr(AMT_ANNUITY, EXT_SOURCE_3) AS corr_value FROM credit_apps
UNION ALL
SELECT 'APARTMENTS_AVG' AS drop_feature, 'AMT_ANNUITY' AS corr_feature, corr(AMT_ANNUITY, APARTMENTS_AVG) AS corr_value FROM credit_apps
UNION ALL
SELECT 'APARTMENTS_MEDI' AS drop_feature, 'AMT_ANNUITY' AS corr_feature, corr(AMT_ANNUITY, APARTMENTS_MEDI) AS corr_value FROM credit_apps
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR' AS drop_feature, 'AMT_ANNUITY' AS corr_feature, corr(AMT_ANNUITY, AMT_REQ_CREDIT_BUREAU_YEAR) AS corr_value FROM credit_apps
UNION ALL
SELECT 'NOISE_1' AS drop_feature, 'AMT_ANNUITY' AS corr_feature, corr(AMT_ANNUITY, NOISE_1) AS corr_value FROM credit_apps
UNION ALL
SELECT 'DAYS_BIRTH' AS drop_feature, 'AMT_GOODS_PRICE' AS corr_feature, corr(AMT_GOODS_PRICE, DAYS_BIRTH) AS corr_value FROM credit_apps
UNION ALL
SELECT 'DAYS_EMPLOYED' AS drop_feature, 'AMT_GOODS_PRICE' AS corr_feature, corr(AMT_GOODS_PRICE, DAYS_EMPLOYED) AS corr_value FROM credit_apps
UNION ALL
SELECT 'OWN_CAR_AGE' AS drop_feature, 'AMT_GOODS_PRICE' AS corr_feature, corr(AMT_GOODS_PRICE, OWN_CAR_AGE) AS corr_value FROM credit_apps
UNION ALL
SELECT 'FLAG_MOBIL' AS drop_feature, 'AMT_GOODS_PRICE' AS corr_feature, corr(AMT_GOODS_PRICE, FLAG_MOBIL) AS corr_value FROM credit_apps
UNION ALL
SELECT 'FLAG_DOCUMENT_2' AS drop_feature, 'AMT_GOODS_PRICE' AS corr_feature, corr(AMT_GOODS_PRICE, FLAG_DOCUMENT_2) AS corr_value FROM credit_apps
UNION ALL
SELECT 'REGION_RATING_CLIENT' AS drop_feature, 'AMT_GOODS_PRICE' AS corr_feature, corr(AMT_GOODS_PRICE, REGION_RATING_CLIENT) AS corr_value FROM credit_apps
UNION ALL
SELECT 'EXT_SOURCE_1' AS drop_feature, 'AMT_GOODS_PRICE' AS corr_feature, corr(AMT_GOODS_PRICE, EXT_SOURCE_1) AS corr_value FROM credit_apps
UNION ALL
SELECT 'EXT_SOURCE_2' AS drop_feature, 'AMT_GOODS_PRICE' AS corr_feature, corr(AMT_GOODS_PRICE, EXT_SOURCE_2) AS corr_value FROM credit_apps
UNION ALL
SELECT 'EXT_SOURCE_3' AS drop_feature, 'AMT_GOODS_PRICE' AS corr_feature, corr(AMT_GOODS_PRICE, EXT_SOURCE_3) AS corr_value FROM credit_apps
UNION ALL
SELECT 'APARTMENTS_AVG' AS drop_feature, 'AMT_GOODS_PRICE' AS corr_feature, corr(AMT_GOODS_PRICE, APARTMENTS_AVG) AS corr_value FROM credit_apps
UNION ALL
SELECT 'APARTMENTS_MEDI' AS drop_feature, 'AMT_GOODS_PRICE' AS corr_feature, corr(AMT_GOODS_PRICE, APARTMENTS_MEDI) AS corr_value FROM credit_apps
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR' AS drop_feature, 'AMT_GOODS_PRICE' AS corr_feature, corr(AMT_GOODS_PRICE, AMT_REQ_CREDIT_BUREAU_YEAR) AS corr_value FROM credit_apps
UNION ALL
SELECT 'NOISE_1' AS drop_feature, 'AMT_GOODS_PRICE' AS corr_feature, corr(AMT_GOODS_PRICE, NOISE_1) AS corr_value FROM credit_apps
UNION ALL
SELECT 'DAYS_EMPLOYED' AS drop_feature, 'DAYS_BIRTH' AS corr_feature, corr(DAYS_BIRTH, DAYS_EMPLOYED) AS corr_value FROM credit_apps
UNION ALL
SELECT 'OWN_CAR_AGE' AS drop_feature, 'DAYS_BIRTH' AS corr_feature, corr(DAYS_BIRTH, OWN_CAR_AGE) AS corr_value FROM credit_apps
UNION ALL
SELECT 'FLAG_MOBIL' AS drop_feature, 'DAYS_BIRTH' AS corr_feature, corr(DAYS_BIRTH, FLAG_MOBIL) AS corr_value FROM credit_apps
UNION ALL
SELECT 'FLAG_DOCUMENT_2' AS drop_feature, 'DAYS_BIRTH' AS corr_feature, corr(DAYS_BIRTH, FLAG_DOCUMENT_2) AS corr_value FROM credit_apps
UNION ALL
SELECT 'REGION_RATING_CLIENT' AS drop_feature, 'DAYS_BIRTH' AS corr_feature, corr(DAYS_BIRTH, REGION_RATING_CLIENT) AS corr_value FROM credit_apps
UNION ALL
SELECT 'EXT_SOURCE_1' AS drop_feature, 'DAYS_BIRTH' AS corr_feature, corr(DAYS_BIRTH, EXT_SOURCE_1) AS corr_value FROM credit_apps
UNION ALL
SELECT 'EXT_SOURCE_2' AS drop_feature, 'DAYS_BIRTH' AS corr_feature, corr(DAYS_BIRTH, EXT_SOURCE_2) AS corr_value FROM credit_apps
UNION ALL
SELECT 'EXT_SOURCE_3' AS drop_feature, 'DAYS_BIRTH' AS corr_feature, corr(DAYS_BIRTH, EXT_SOURCE_3) AS corr_value FROM credit_apps
UNION ALL
SELECT 'APARTMENTS_AVG' AS drop_feature, 'DAYS_BIRTH' AS corr_feature, corr(DAYS_BIRTH, APARTMENTS_AVG) AS corr_value FROM credit_apps
UNION ALL
SELECT 'APARTMENTS_MEDI' AS drop_feature, 'DAYS_BIRTH' AS corr_feature, corr(DAYS_BIRTH, APARTMENTS_MEDI) AS corr_value FROM credit_apps
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR' AS drop_feature, 'DAYS_BIRTH' AS corr_feature, corr(DAYS_BIRTH, AMT_REQ_CREDIT_BUREAU_YEAR) AS corr_value FROM credit_apps
UNION ALL
SELECT 'NOISE_1' AS drop_feature, 'DAYS_BIRTH' AS corr_feature, corr(DAYS_BIRTH, NOISE_1) AS corr_value FROM credit_apps
UNION ALL
SELECT 'OWN_CAR_AGE' AS drop_feature, 'DAYS_EMPLOYED' AS corr_feature, corr(DAYS_EMPLOYED, OWN_CAR_AGE) AS corr_value FROM credit_apps
UNION ALL
SELECT 'FLAG_MOBIL' AS drop_feature, 'DAYS_EMPLOYED' AS corr_feature, corr(DAYS_EMPLOYED, FLAG_MOBIL) AS corr_value FROM credit_apps
UNION ALL
SELECT 'FLAG_DOCUMENT_2' AS drop_feature, 'DAYS_EMPLOYED' AS corr_feature, corr(DAYS_EMPLOYED, FLAG_DOCUMENT_2) AS corr_value FROM credit_apps
UNION ALL
SELECT 'REGION_RATING_CLIENT' AS drop_feature, 'DAYS_EMPLOYED' AS corr_feature, corr(DAYS_EMPLOYED, REGION_RATING_CLIENT) AS corr_value FROM credit_apps
UNION ALL
SELECT 'EXT_SOURCE_1' AS drop_feature, 'DAYS_EMPLOYED' AS corr_feature, corr(DAYS_EMPLOYED, EXT_SOURCE_1) AS corr_value FROM credit_apps
UNION ALL
SELECT 'EXT_SOURCE_2' AS drop_feature, 'DAYS_EMPLOYED' AS corr_feature, corr(DAYS_EMPLOYED, EXT_SOURCE_2) AS corr_value FROM credit_apps
UNION ALL
SELECT 'EXT_SOURCE_3' AS drop_feature, 'DAYS_EMPLOYED' AS corr_feature, corr(DAYS_EMPLOYED, EXT_SOURCE_3) AS corr_value FROM credit_apps
UNION ALL
SELECT 'APARTMENTS_AVG' AS drop_feature, 'DAYS_EMPLOYED' AS corr_feature, corr(DAYS_EMPLOYED, APARTMENTS_AVG) AS corr_value FROM credit_apps
UNION ALL
SELECT 'APARTMENTS_MEDI' AS drop_feature, 'DAYS_EMPLOYED' AS corr_feature, corr(DAYS_EMPLOYED, APARTMENTS_MEDI) AS corr_value FROM credit_apps
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR' AS drop_feature, 'DAYS_EMPLOYED' AS corr_feature, corr(DAYS_EMPLOYED, AMT_REQ_CREDIT_BUREAU_YEAR) AS corr_value FROM credit_apps
UNION ALL
SELECT 'NOISE_1' AS drop_feature, 'DAYS_EMPLOYED' AS corr_feature, corr(DAYS_EMPLOYED, NOISE_1) AS corr_value FROM credit_apps
UNION ALL
SELECT 'FLAG_MOBIL' AS drop_feature, 'OWN_CAR_AGE' AS corr_feature, corr(OWN_CAR_AGE, FLAG_MOBIL) AS corr_value FROM credit_apps
UNION ALL
SELECT 'FLAG_DOCUMENT_2' AS drop_feature, 'OWN_CAR_AGE' AS corr_feature, corr(OWN_CAR_AGE, FLAG_DOCUMENT_2) AS corr_value FROM credit_apps
UNION ALL
SELECT 'REGION_RATING_CLIENT' AS drop_feature, 'OWN_CAR_AGE' AS corr_feature, corr(OWN_CAR_AGE, REGION_RATING_CLIENT) AS corr_value FROM credit_apps
UNION ALL
SELECT 'EXT_SOURCE_1' AS drop_feature, 'OWN_CAR_AGE' AS corr_feature, corr(OWN_CAR_AGE, EXT_SOURCE_1) AS corr_value FROM credit_apps
UNION ALL
SELECT 'EXT_SOURCE_2' AS drop_feature, 'OWN_CAR_AGE' AS corr_feature, corr(OWN_CAR_AGE, EXT_SOURCE_2) AS corr_value FROM credit_apps
UNION ALL
SELECT 'EXT_SOURCE_3' AS drop_feature, 'OWN_CAR_AGE' AS corr_feature, corr(OWN_CAR_AGE, EXT_SOURCE_3) AS corr_value FROM credit_apps
UNION ALL
SELECT 'APARTMENTS_AVG' AS drop_feature, 'OWN_CAR_AGE' AS corr_feature, corr(OWN_CAR_AGE, APARTMENTS_AVG) AS corr_value FROM credit_apps
UNION ALL
SELECT 'APARTMENTS_MEDI' AS drop_feature, 'OWN_CAR_AGE' AS corr_feature, corr(OWN_CAR_AGE, APARTMENTS_MEDI) AS corr_value FROM credit_apps
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR' AS drop_feature, 'OWN_CAR_AGE' AS corr_feature, corr(OWN_CAR_AGE, AMT_REQ_CREDIT_BUREAU_YEAR) AS corr_value FROM credit_apps
UNION ALL
SELECT 'NOISE_1' AS drop_feature, 'OWN_CAR_AGE' AS corr_feature, corr(OWN_CAR_AGE, NOISE_1) AS corr_value FROM credit_apps
UNION ALL
SELECT 'FLAG_DOCUMENT_2' AS drop_feature, 'FLAG_MOBIL' AS corr_feature, corr(FLAG_MOBIL, FLAG_DOCUMENT_2) AS corr_value FROM credit_apps
UNION ALL
SELECT 'REGION_RATING_CLIENT' AS drop_feature, 'FLAG_MOBIL' AS corr_feature, corr(FLAG_MOBIL, REGION_RATING_CLIENT) AS corr_value FROM credit_apps
UNION ALL
SELECT 'EXT_SOURCE_1' AS drop_feature, 'FLAG_MOBIL' AS corr_feature, corr(FLAG_MOBIL, EXT_SOURCE_1) AS corr_value FROM credit_apps
UNION ALL
SELECT 'EXT_SOURCE_2' AS drop_feature, 'FLAG_MOBIL' AS corr_feature, corr(FLAG_MOBIL, EXT_SOURCE_2) AS corr_value FROM credit_apps
UNION ALL
SELECT 'EXT_SOURCE_3' AS drop_feature, 'FLAG_MOBIL' AS corr_feature, corr(FLAG_MOBIL, EXT_SOURCE_3) AS corr_value FROM credit_apps
UNION ALL
SELECT 'APARTMENTS_AVG' AS drop_feature, 'FLAG_MOBIL' AS corr_feature, corr(FLAG_MOBIL, APARTMENTS_AVG) AS corr_value FROM credit_apps
UNION ALL
SELECT 'APARTMENTS_MEDI' AS drop_feature, 'FLAG_MOBIL' AS corr_feature, corr(FLAG_MOBIL, APARTMENTS_MEDI) AS corr_value FROM credit_apps
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR' AS drop_feature, 'FLAG_MOBIL' AS corr_feature, corr(FLAG_MOBIL, AMT_REQ_CREDIT_BUREAU_YEAR) AS corr_value FROM credit_apps
UNION ALL
SELECT 'NOISE_1' AS drop_feature, 'FLAG_MOBIL' AS corr_feature, corr(FLAG_MOBIL, NOISE_1) AS corr_value FROM credit_apps
UNION ALL
SELECT 'REGION_RATING_CLIENT' AS drop_feature, 'FLAG_DOCUMENT_2' AS corr_feature, corr(FLAG_DOCUMENT_2, REGION_RATING_CLIENT) AS corr_value FROM credit_apps
UNION ALL
SELECT 'EXT_SOURCE_1' AS drop_feature, 'FLAG_DOCUMENT_2' AS corr_feature, corr(FLAG_DOCUMENT_2, EXT_SOURCE_1) AS corr_value FROM credit_apps
UNION ALL
SELECT 'EXT_SOURCE_2' AS drop_feature, 'FLAG_DOCUMENT_2' AS corr_feature, corr(FLAG_DOCUMENT_2, EXT_SOURCE_2) AS corr_value FROM credit_apps
UNION ALL
SELECT 'EXT_SOURCE_3' AS drop_feature, 'FLAG_DOCUMENT_2' AS corr_feature, corr(FLAG_DOCUMENT_2, EXT_SOURCE_3) AS corr_value FROM credit_apps
UNION ALL
SELECT 'APARTMENTS_AVG' AS drop_feature, 'FLAG_DOCUMENT_2' AS corr_feature, corr(FLAG_DOCUMENT_2, APARTMENTS_AVG) AS corr_value FROM credit_apps
UNION ALL
SELECT 'APARTMENTS_MEDI' AS drop_feature, 'FLAG_DOCUMENT_2' AS corr_feature, corr(FLAG_DOCUMENT_2, APARTMENTS_MEDI) AS corr_value FROM credit_apps
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR' AS drop_feature, 'FLAG_DOCUMENT_2' AS corr_feature, corr(FLAG_DOCUMENT_2, AMT_REQ_CREDIT_BUREAU_YEAR) AS corr_value FROM credit_apps
UNION ALL
SELECT 'NOISE_1' AS drop_feature, 'FLAG_DOCUMENT_2' AS corr_feature, corr(FLAG_DOCUMENT_2, NOISE_1) AS corr_value FROM credit_apps
UNION ALL
SELECT 'EXT_SOURCE_1' AS drop_feature, 'REGION_RATING_CLIENT' AS corr_feature, corr(REGION_RATING_CLIENT, EXT_SOURCE_1) AS corr_value FROM credit_apps
UNION ALL
SELECT 'EXT_SOURCE_2' AS drop_feature, 'REGION_RATING_CLIENT' AS corr_feature, corr(REGION_RATING_CLIENT, EXT_SOURCE_2) AS corr_value FROM credit_apps
UNION ALL
SELECT 'EXT_SOURCE_3' AS drop_feature, 'REGION_RATING_CLIENT' AS corr_feature, corr(REGION_RATING_CLIENT, EXT_SOURCE_3) AS corr_value FROM credit_apps
UNION ALL
SELECT 'APARTMENTS_AVG' AS drop_feature, 'REGION_RATING_CLIENT' AS corr_feature, corr(REGION_RATING_CLIENT, APARTMENTS_AVG) AS corr_value FROM credit_apps
UNION ALL
SELECT 'APARTMENTS_MEDI' AS drop_feature, 'REGION_RATING_CLIENT' AS corr_feature, corr(REGION_RATING_CLIENT, APARTMENTS_MEDI) AS corr_value FROM credit_apps
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR' AS drop_feature, 'REGION_RATING_CLIENT' AS corr_feature, corr(REGION_RATING_CLIENT, AMT_REQ_CREDIT_BUREAU_YEAR) AS corr_value FROM credit_apps
UNION ALL
SELECT 'NOISE_1' AS drop_feature, 'REGION_RATING_CLIENT' AS corr_feature, corr(REGION_RATING_CLIENT, NOISE_1) AS corr_value FROM credit_apps
UNION ALL
SELECT 'EXT_SOURCE_2' AS drop_feature, 'EXT_SOURCE_1' AS corr_feature, corr(EXT_SOURCE_1, EXT_SOURCE_2) AS corr_value FROM credit_apps
UNION ALL
SELECT 'EXT_SOURCE_3' AS drop_feature, 'EXT_SOURCE_1' AS corr_feature, corr(EXT_SOURCE_1, EXT_SOURCE_3) AS corr_value FROM credit_apps
UNION ALL
SELECT 'APARTMENTS_AVG' AS drop_feature, 'EXT_SOURCE_1' AS corr_feature, corr(EXT_SOURCE_1, APARTMENTS_AVG) AS corr_value FROM credit_apps
UNION ALL
SELECT 'APARTMENTS_MEDI' AS drop_feature, 'EXT_SOURCE_1' AS corr_feature, corr(EXT_SOURCE_1, APARTMENTS_MEDI) AS corr_value FROM credit_apps
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR' AS drop_feature, 'EXT_SOURCE_1' AS corr_feature, corr(EXT_SOURCE_1, AMT_REQ_CREDIT_BUREAU_YEAR) AS corr_value FROM credit_apps
UNION ALL
SELECT 'NOISE_1' AS drop_feature, 'EXT_SOURCE_1' AS corr_feature, corr(EXT_SOURCE_1, NOISE_1) AS corr_value FROM credit_apps
UNION ALL
SELECT 'EXT_SOURCE_3' AS drop_feature, 'EXT_SOURCE_2' AS corr_feature, corr(EXT_SOURCE_2, EXT_SOURCE_3) AS corr_value FROM credit_apps
UNION ALL
SELECT 'APARTMENTS_AVG' AS drop_feature, 'EXT_SOURCE_2' AS corr_feature, corr(EXT_SOURCE_2, APARTMENTS_AVG) AS corr_value FROM credit_apps
UNION ALL
SELECT 'APARTMENTS_MEDI' AS drop_feature, 'EXT_SOURCE_2' AS corr_feature, corr(EXT_SOURCE_2, APARTMENTS_MEDI) AS corr_value FROM credit_apps
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR' AS drop_feature, 'EXT_SOURCE_2' AS corr_feature, corr(EXT_SOURCE_2, AMT_REQ_CREDIT_BUREAU_YEAR) AS corr_value FROM credit_apps
UNION ALL
SELECT 'NOISE_1' AS drop_feature, 'EXT_SOURCE_2' AS corr_feature, corr(EXT_SOURCE_2, NOISE_1) AS corr_value FROM credit_apps
UNION ALL
SELECT 'APARTMENTS_AVG' AS drop_feature, 'EXT_SOURCE_3' AS corr_feature, corr(EXT_SOURCE_3, APARTMENTS_AVG) AS corr_value FROM credit_apps
UNION ALL
SELECT 'APARTMENTS_MEDI' AS drop_feature, 'EXT_SOURCE_3' AS corr_feature, corr(EXT_SOURCE_3, APARTMENTS_MEDI) AS corr_value FROM credit_apps
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR' AS drop_feature, 'EXT_SOURCE_3' AS corr_feature, corr(EXT_SOURCE_3, AMT_REQ_CREDIT_BUREAU_YEAR) AS corr_value FROM credit_apps
UNION ALL
SELECT 'NOISE_1' AS drop_feature, 'EXT_SOURCE_3' AS corr_feature, corr(EXT_SOURCE_3, NOISE_1) AS corr_value FROM credit_apps
UNION ALL
SELECT 'APARTMENTS_MEDI' AS drop_feature, 'APARTMENTS_AVG' AS corr_feature, corr(APARTMENTS_AVG, APARTMENTS_MEDI) AS corr_value FROM credit_apps
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR' AS drop_feature, 'APARTMENTS_AVG' AS corr_feature, corr(APARTMENTS_AVG, AMT_REQ_CREDIT_BUREAU_YEAR) AS corr_value FROM credit_apps
UNION ALL
SELECT 'NOISE_1' AS drop_feature, 'APARTMENTS_AVG' AS corr_feature, corr(APARTMENTS_AVG, NOISE_1) AS corr_value FROM credit_apps
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR' AS drop_feature, 'APARTMENTS_MEDI' AS corr_feature, corr(APARTMENTS_MEDI, AMT_REQ_CREDIT_BUREAU_YEAR) AS corr_value FROM credit_apps
UNION ALL
SELECT 'NOISE_1' AS drop_feature, 'APARTMENTS_MEDI' AS corr_feature, corr(APARTMENTS_MEDI, NOISE_1) AS corr_value FROM credit_apps
UNION ALL
SELECT 'NOISE_1' AS drop_feature, 'AMT_REQ_CREDIT_BUREAU_YEAR' AS corr_feature, corr(AMT_REQ_CREDIT_BUREAU_YEAR, NOISE_1) AS corr_value FROM credit_apps
) WHERE isfinite(corr_value) AND abs(corr_value) > 0.975
