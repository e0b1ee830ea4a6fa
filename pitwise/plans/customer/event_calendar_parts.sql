-- Calendar parts of each event time.
SELECT cust_id, data_date,
       CAST(year(data_date) AS INTEGER) AS data_date_year,
       CAST(quarter(data_date) AS INTEGER) AS data_date_quarter,
       CAST(month(data_date) AS INTEGER) AS data_date_month,
       CAST(day(data_date) AS INTEGER) AS data_date_day,
       CAST(weekofyear(data_date) AS INTEGER) AS data_date_weekofyear,
       CAST(isodow(data_date) AS INTEGER) AS data_date_dayofweek,
       CAST(CASE WHEN isodow(data_date) >= 6 THEN 1 ELSE 0 END AS INTEGER) AS data_date_weekend
FROM cust_events
