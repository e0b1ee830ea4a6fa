-- The ten customers with the most events; ties by cust_id.
SELECT CAST(row_number() OVER (ORDER BY n_events DESC, cust_id) AS INTEGER) AS rank, cust_id, n_events
FROM (SELECT cust_id, count(*) AS n_events FROM cust_events WHERE cust_id IS NOT NULL GROUP BY cust_id)
QUALIFY rank <= 10
