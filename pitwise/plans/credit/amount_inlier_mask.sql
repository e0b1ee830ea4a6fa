-- Per cell: inside three IQRs of the interpolated quartiles (null is never an inlier).
WITH fences AS (
  SELECT quantile_cont(AMT_INCOME_TOTAL, 0.25) AS AMT_INCOME_TOTAL_p25, quantile_cont(AMT_INCOME_TOTAL, 0.75) AS AMT_INCOME_TOTAL_p75,
         quantile_cont(AMT_CREDIT, 0.25) AS AMT_CREDIT_p25, quantile_cont(AMT_CREDIT, 0.75) AS AMT_CREDIT_p75,
         quantile_cont(AMT_ANNUITY, 0.25) AS AMT_ANNUITY_p25, quantile_cont(AMT_ANNUITY, 0.75) AS AMT_ANNUITY_p75,
         quantile_cont(DAYS_EMPLOYED, 0.25) AS DAYS_EMPLOYED_p25, quantile_cont(DAYS_EMPLOYED, 0.75) AS DAYS_EMPLOYED_p75
  FROM credit_apps
)
SELECT app_id, coalesce(AMT_INCOME_TOTAL BETWEEN AMT_INCOME_TOTAL_p25 - 3 * (AMT_INCOME_TOTAL_p75 - AMT_INCOME_TOTAL_p25) AND AMT_INCOME_TOTAL_p75 + 3 * (AMT_INCOME_TOTAL_p75 - AMT_INCOME_TOTAL_p25), false) AS AMT_INCOME_TOTAL_inlier, coalesce(AMT_CREDIT BETWEEN AMT_CREDIT_p25 - 3 * (AMT_CREDIT_p75 - AMT_CREDIT_p25) AND AMT_CREDIT_p75 + 3 * (AMT_CREDIT_p75 - AMT_CREDIT_p25), false) AS AMT_CREDIT_inlier, coalesce(AMT_ANNUITY BETWEEN AMT_ANNUITY_p25 - 3 * (AMT_ANNUITY_p75 - AMT_ANNUITY_p25) AND AMT_ANNUITY_p75 + 3 * (AMT_ANNUITY_p75 - AMT_ANNUITY_p25), false) AS AMT_ANNUITY_inlier, coalesce(DAYS_EMPLOYED BETWEEN DAYS_EMPLOYED_p25 - 3 * (DAYS_EMPLOYED_p75 - DAYS_EMPLOYED_p25) AND DAYS_EMPLOYED_p75 + 3 * (DAYS_EMPLOYED_p75 - DAYS_EMPLOYED_p25), false) AS DAYS_EMPLOYED_inlier
FROM credit_apps, fences
