-- Each feature column's kind and 1-based position.
SELECT column_name,
       CASE WHEN data_type IN ('TINYINT','SMALLINT','INTEGER','BIGINT','HUGEINT','FLOAT','DOUBLE') OR data_type LIKE 'DECIMAL%' THEN 'numeric'
            WHEN data_type = 'VARCHAR' THEN 'string' ELSE 'other' END AS kind,
       CAST(ordinal_position AS INTEGER) AS position
FROM information_schema.columns
WHERE table_name = 'credit_apps' AND column_name NOT IN ('app_id', 'TARGET')
