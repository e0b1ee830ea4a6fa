-- Outliers and nulls replaced by the mean of the column's inliers.
WITH fences AS (
  SELECT quantile_cont(AMT_INCOME_TOTAL, 0.25) AS AMT_INCOME_TOTAL_p25, quantile_cont(AMT_INCOME_TOTAL, 0.75) AS AMT_INCOME_TOTAL_p75,
         quantile_cont(AMT_CREDIT, 0.25) AS AMT_CREDIT_p25, quantile_cont(AMT_CREDIT, 0.75) AS AMT_CREDIT_p75,
         quantile_cont(AMT_ANNUITY, 0.25) AS AMT_ANNUITY_p25, quantile_cont(AMT_ANNUITY, 0.75) AS AMT_ANNUITY_p75,
         quantile_cont(DAYS_EMPLOYED, 0.25) AS DAYS_EMPLOYED_p25, quantile_cont(DAYS_EMPLOYED, 0.75) AS DAYS_EMPLOYED_p75
  FROM credit_apps
), means AS (
  SELECT avg(AMT_INCOME_TOTAL) FILTER (WHERE coalesce(AMT_INCOME_TOTAL BETWEEN AMT_INCOME_TOTAL_p25 - 3 * (AMT_INCOME_TOTAL_p75 - AMT_INCOME_TOTAL_p25) AND AMT_INCOME_TOTAL_p75 + 3 * (AMT_INCOME_TOTAL_p75 - AMT_INCOME_TOTAL_p25), false)) AS AMT_INCOME_TOTAL_mean,
         avg(AMT_CREDIT) FILTER (WHERE coalesce(AMT_CREDIT BETWEEN AMT_CREDIT_p25 - 3 * (AMT_CREDIT_p75 - AMT_CREDIT_p25) AND AMT_CREDIT_p75 + 3 * (AMT_CREDIT_p75 - AMT_CREDIT_p25), false)) AS AMT_CREDIT_mean,
         avg(AMT_ANNUITY) FILTER (WHERE coalesce(AMT_ANNUITY BETWEEN AMT_ANNUITY_p25 - 3 * (AMT_ANNUITY_p75 - AMT_ANNUITY_p25) AND AMT_ANNUITY_p75 + 3 * (AMT_ANNUITY_p75 - AMT_ANNUITY_p25), false)) AS AMT_ANNUITY_mean,
         avg(DAYS_EMPLOYED) FILTER (WHERE coalesce(DAYS_EMPLOYED BETWEEN DAYS_EMPLOYED_p25 - 3 * (DAYS_EMPLOYED_p75 - DAYS_EMPLOYED_p25) AND DAYS_EMPLOYED_p75 + 3 * (DAYS_EMPLOYED_p75 - DAYS_EMPLOYED_p25), false)) AS DAYS_EMPLOYED_mean
  FROM credit_apps, fences
)
SELECT app_id, CASE WHEN coalesce(AMT_INCOME_TOTAL BETWEEN AMT_INCOME_TOTAL_p25 - 3 * (AMT_INCOME_TOTAL_p75 - AMT_INCOME_TOTAL_p25) AND AMT_INCOME_TOTAL_p75 + 3 * (AMT_INCOME_TOTAL_p75 - AMT_INCOME_TOTAL_p25), false) THEN CAST(AMT_INCOME_TOTAL AS DOUBLE) ELSE AMT_INCOME_TOTAL_mean END AS AMT_INCOME_TOTAL, CASE WHEN coalesce(AMT_CREDIT BETWEEN AMT_CREDIT_p25 - 3 * (AMT_CREDIT_p75 - AMT_CREDIT_p25) AND AMT_CREDIT_p75 + 3 * (AMT_CREDIT_p75 - AMT_CREDIT_p25), false) THEN CAST(AMT_CREDIT AS DOUBLE) ELSE AMT_CREDIT_mean END AS AMT_CREDIT, CASE WHEN coalesce(AMT_ANNUITY BETWEEN AMT_ANNUITY_p25 - 3 * (AMT_ANNUITY_p75 - AMT_ANNUITY_p25) AND AMT_ANNUITY_p75 + 3 * (AMT_ANNUITY_p75 - AMT_ANNUITY_p25), false) THEN CAST(AMT_ANNUITY AS DOUBLE) ELSE AMT_ANNUITY_mean END AS AMT_ANNUITY, CASE WHEN coalesce(DAYS_EMPLOYED BETWEEN DAYS_EMPLOYED_p25 - 3 * (DAYS_EMPLOYED_p75 - DAYS_EMPLOYED_p25) AND DAYS_EMPLOYED_p75 + 3 * (DAYS_EMPLOYED_p75 - DAYS_EMPLOYED_p25), false) THEN CAST(DAYS_EMPLOYED AS DOUBLE) ELSE DAYS_EMPLOYED_mean END AS DAYS_EMPLOYED
FROM credit_apps, fences, means
