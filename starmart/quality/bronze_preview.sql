SELECT * FROM orders_raw ORDER BY ingestion_timestamp DESC, COLUMNS(*) NULLS FIRST LIMIT 5
