-- Order rows that occur exactly once over all columns (nulls equal).
SELECT dealer_code, sap_order_code, code, create_time, invoice_type, order_total_money, invoice_money
FROM dealer_orders
GROUP BY ALL HAVING count(*) = 1
