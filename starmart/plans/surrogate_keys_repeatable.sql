SELECT order_id, row_number() OVER (ORDER BY order_id) AS order_sk
FROM (SELECT DISTINCT order_id FROM orders_raw WHERE order_id IS NOT NULL)
