SELECT DISTINCT * FROM orders_raw
QUALIFY order_id IS NULL OR ingestion_timestamp = max(ingestion_timestamp) OVER (PARTITION BY order_id)
