WITH latest AS (
    SELECT * FROM orders_raw
    WHERE order_id IS NOT NULL
    QUALIFY ingestion_timestamp = max(ingestion_timestamp) OVER (PARTITION BY order_id)
)
SELECT
    order_id,
    product_id,
    product_sk,
    count(*) AS quantity,
    coalesce(sum(try_cast(price::VARCHAR AS DECIMAL(18, 2))), 0)::DECIMAL(28, 2) AS price_total,
    coalesce(sum(try_cast(freight_value::VARCHAR AS DECIMAL(18, 2))), 0)::DECIMAL(28, 2) AS freight_total,
    min(order_purchase_timestamp) AS purchased_at
FROM latest
LEFT JOIN dw_dim_product USING (product_id)
WHERE product_id IS NOT NULL AND order_status != 'unavailable'
GROUP BY order_id, product_id, product_sk
