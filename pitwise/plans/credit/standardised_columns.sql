-- (x - mean) / population sd; a constant column gives 0.
WITH s AS (SELECT avg(AMT_INCOME_TOTAL) AS AMT_INCOME_TOTAL_m, stddev_pop(AMT_INCOME_TOTAL) AS AMT_INCOME_TOTAL_s, min(AMT_INCOME_TOTAL) AS AMT_INCOME_TOTAL_lo, max(AMT_INCOME_TOTAL) AS AMT_INCOME_TOTAL_hi, avg(AMT_CREDIT) AS AMT_CREDIT_m, stddev_pop(AMT_CREDIT) AS AMT_CREDIT_s, min(AMT_CREDIT) AS AMT_CREDIT_lo, max(AMT_CREDIT) AS AMT_CREDIT_hi, avg(DAYS_BIRTH) AS DAYS_BIRTH_m, stddev_pop(DAYS_BIRTH) AS DAYS_BIRTH_s, min(DAYS_BIRTH) AS DAYS_BIRTH_lo, max(DAYS_BIRTH) AS DAYS_BIRTH_hi FROM credit_apps)
SELECT app_id, CASE WHEN AMT_INCOME_TOTAL IS NULL THEN NULL WHEN AMT_INCOME_TOTAL_s = 0 THEN 0.0 ELSE (AMT_INCOME_TOTAL - AMT_INCOME_TOTAL_m) / AMT_INCOME_TOTAL_s END AS AMT_INCOME_TOTAL, CASE WHEN AMT_CREDIT IS NULL THEN NULL WHEN AMT_CREDIT_s = 0 THEN 0.0 ELSE (AMT_CREDIT - AMT_CREDIT_m) / AMT_CREDIT_s END AS AMT_CREDIT, CASE WHEN DAYS_BIRTH IS NULL THEN NULL WHEN DAYS_BIRTH_s = 0 THEN 0.0 ELSE (DAYS_BIRTH - DAYS_BIRTH_m) / DAYS_BIRTH_s END AS DAYS_BIRTH
FROM credit_apps, s
