SELECT
    orders.order_id,
    orders.customer_id,
    orders.order_purchase_timestamp,
    staged.customer_city,
    staged.customer_state,
    staged.customer_zip_code_prefix,
    staged.ingestion_timestamp AS staged_at
FROM ${loadable_rows} AS orders
ASOF LEFT JOIN ${staged_addresses} AS staged
    ON orders.customer_id = staged.customer_id AND orders.order_purchase_timestamp >= staged.ingestion_timestamp
