-- The bronze rows that pass silver's status filter.
SELECT * FROM orders_raw WHERE order_status != 'unavailable'
