-- Distinct non-null values of kind, item and item_id as text.
SELECT DISTINCT 'kind' AS column_name, CAST(kind AS VARCHAR) AS value FROM cust_events WHERE kind IS NOT NULL
UNION ALL
SELECT DISTINCT 'item', CAST(item AS VARCHAR) FROM cust_events WHERE item IS NOT NULL
UNION ALL
SELECT DISTINCT 'item_id', item_id FROM cust_events WHERE item_id IS NOT NULL
