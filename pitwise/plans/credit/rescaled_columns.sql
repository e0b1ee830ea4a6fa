-- (x - min) / (max - min); a constant column gives 0.
WITH s AS (SELECT avg(AMT_INCOME_TOTAL) AS AMT_INCOME_TOTAL_m, stddev_pop(AMT_INCOME_TOTAL) AS AMT_INCOME_TOTAL_s, min(AMT_INCOME_TOTAL) AS AMT_INCOME_TOTAL_lo, max(AMT_INCOME_TOTAL) AS AMT_INCOME_TOTAL_hi, avg(AMT_CREDIT) AS AMT_CREDIT_m, stddev_pop(AMT_CREDIT) AS AMT_CREDIT_s, min(AMT_CREDIT) AS AMT_CREDIT_lo, max(AMT_CREDIT) AS AMT_CREDIT_hi, avg(DAYS_BIRTH) AS DAYS_BIRTH_m, stddev_pop(DAYS_BIRTH) AS DAYS_BIRTH_s, min(DAYS_BIRTH) AS DAYS_BIRTH_lo, max(DAYS_BIRTH) AS DAYS_BIRTH_hi FROM credit_apps)
SELECT app_id, CASE WHEN AMT_INCOME_TOTAL IS NULL THEN NULL WHEN AMT_INCOME_TOTAL_hi = AMT_INCOME_TOTAL_lo THEN 0.0 ELSE CAST(AMT_INCOME_TOTAL - AMT_INCOME_TOTAL_lo AS DOUBLE) / (AMT_INCOME_TOTAL_hi - AMT_INCOME_TOTAL_lo) END AS AMT_INCOME_TOTAL, CASE WHEN AMT_CREDIT IS NULL THEN NULL WHEN AMT_CREDIT_hi = AMT_CREDIT_lo THEN 0.0 ELSE CAST(AMT_CREDIT - AMT_CREDIT_lo AS DOUBLE) / (AMT_CREDIT_hi - AMT_CREDIT_lo) END AS AMT_CREDIT, CASE WHEN DAYS_BIRTH IS NULL THEN NULL WHEN DAYS_BIRTH_hi = DAYS_BIRTH_lo THEN 0.0 ELSE CAST(DAYS_BIRTH - DAYS_BIRTH_lo AS DOUBLE) / (DAYS_BIRTH_hi - DAYS_BIRTH_lo) END AS DAYS_BIRTH
FROM credit_apps, s
