-- Typed dealer orders: month-first create_time, two-decimal money; unparseable rows left out.
WITH t AS (
  SELECT *, try_strptime(create_time, '%m/%d/%Y %H:%M:%S') AS ct,
         trim(order_total_money) AS tm, trim(invoice_money) AS im
  FROM dealer_orders
)
SELECT dealer_code, sap_order_code, code, ct AS create_time, invoice_type,
       TRY_CAST(nullif(tm, '') AS DECIMAL(18,2)) AS order_total_money, TRY_CAST(nullif(im, '') AS DECIMAL(18,2)) AS invoice_money
FROM t
WHERE ct IS NOT NULL
  AND (tm IS NULL OR tm = '' OR regexp_full_match(tm, '-?[0-9]+(\.[0-9]{0,2})?') AND TRY_CAST(tm AS DECIMAL(18,2)) IS NOT NULL)
  AND (im IS NULL OR im = '' OR regexp_full_match(im, '-?[0-9]+(\.[0-9]{0,2})?') AND TRY_CAST(im AS DECIMAL(18,2)) IS NOT NULL)
