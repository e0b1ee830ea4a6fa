-- Events on or after the earliest sample time minus 180 days.
SELECT * FROM cust_events
WHERE data_date >= (SELECT min(sample_date) FROM sample_points) - INTERVAL 180 DAY
