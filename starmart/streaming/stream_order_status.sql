SELECT
    order_id,
    first(order_status ORDER BY ingestion_timestamp DESC, order_status DESC) AS order_status,
    first(order_status ORDER BY ingestion_timestamp, order_status DESC) AS first_status,
    min(ingestion_timestamp) AS first_seen,
    max(ingestion_timestamp) AS last_seen,
    count(DISTINCT ingestion_timestamp) AS loads
FROM orders_raw
WHERE order_id IS NOT NULL AND order_status IS NOT NULL
GROUP BY order_id
