-- Samples (flag 1) and events (flag 0) under common role names.
SELECT cust_id AS "key", sample_date AS sort, prd_id AS prod_id, 1 AS flag, label,
       CAST(NULL AS BIGINT) AS kind, CAST(NULL AS BIGINT) AS item, CAST(NULL AS BIGINT) AS cnt,
       CAST(NULL AS DOUBLE) AS val, CAST(NULL AS TIMESTAMP) AS load_time
FROM sample_points
UNION ALL
SELECT cust_id, data_date, item_id, 0, CAST(NULL AS INTEGER), kind, item, cnt, val, load_time
FROM cust_events
