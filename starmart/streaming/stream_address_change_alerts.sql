SELECT DISTINCT
    order_id, customer_id, orders.customer_zip_code_prefix AS order_zip, staged.customer_zip_code_prefix AS staged_zip
FROM ${loadable_rows} AS orders
JOIN customer_staging AS staged USING (customer_id)
WHERE order_id IS NOT NULL
  AND order_zip != staged_zip
  AND staged.ingestion_timestamp BETWEEN order_purchase_timestamp AND order_purchase_timestamp + INTERVAL 7 DAY
