-- Every null filled with -999 (text: '-999').
SELECT coalesce(app_id, -999) AS app_id,
       coalesce(TARGET, -999) AS TARGET,
       coalesce(NAME_CONTRACT_TYPE, '-999') AS NAME_CONTRACT_TYPE,
       coalesce(CODE_GENDER, '-999') AS CODE_GENDER,
       coalesce(FLAG_OWN_CAR, '-999') AS FLAG_OWN_CAR,
       coalesce(CNT_CHILDREN, -999) AS CNT_CHILDREN,
       coalesce(AMT_INCOME_TOTAL, -999) AS AMT_INCOME_TOTAL,
       coalesce(AMT_CREDIT, -999) AS AMT_CREDIT,
       coalesce(AMT_ANNUITY, -999) AS AMT_ANNUITY,
       coalesce(AMT_GOODS_PRICE, -999) AS AMT_GOODS_PRICE,
       coalesce(DAYS_BIRTH, -999) AS DAYS_BIRTH,
       coalesce(DAYS_EMPLOYED, -999) AS DAYS_EMPLOYED,
       coalesce(OWN_CAR_AGE, -999) AS OWN_CAR_AGE,
       coalesce(FLAG_MOBIL, -999) AS FLAG_MOBIL,
       coalesce(FLAG_DOCUMENT_2, -999) AS FLAG_DOCUMENT_2,
       coalesce(OCCUPATION_TYPE, '-999') AS OCCUPATION_TYPE,
       coalesce(REGION_RATING_CLIENT, -999) AS REGION_RATING_CLIENT,
       coalesce(EXT_SOURCE_1, -999) AS EXT_SOURCE_1,
       coalesce(EXT_SOURCE_2, -999) AS EXT_SOURCE_2,
       coalesce(EXT_SOURCE_3, -999) AS EXT_SOURCE_3,
       coalesce(APARTMENTS_AVG, -999) AS APARTMENTS_AVG,
       coalesce(APARTMENTS_MEDI, -999) AS APARTMENTS_MEDI,
       coalesce(AMT_REQ_CREDIT_BUREAU_YEAR, -999) AS AMT_REQ_CREDIT_BUREAU_YEAR,
       coalesce(NOISE_1, -999) AS NOISE_1
FROM credit_apps
