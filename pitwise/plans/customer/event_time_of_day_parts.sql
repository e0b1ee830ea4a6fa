-- Time-of-day parts of each event time.
SELECT cust_id, data_date,
       CAST(hour(data_date) AS INTEGER) AS data_date_hour,
       CAST(minute(data_date) AS INTEGER) AS data_date_minute,
       CAST(second(data_date) AS INTEGER) AS data_date_second,
       CAST(hour(data_date) // 6 AS INTEGER) AS data_date_hour_sec,
       CAST(hour(data_date) // 12 AS INTEGER) AS data_date_day_or_night
FROM cust_events
