SELECT 'bronze.orders' AS table_name, count(*) AS row_count FROM orders_raw
UNION ALL SELECT 'silver.' || table_name, row_count FROM ${silver_load}
