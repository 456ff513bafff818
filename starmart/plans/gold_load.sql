WITH single_orders AS (
    SELECT * FROM ${silver_orders}
    QUALIFY count(*) OVER (PARTITION BY order_id) = 1
)
SELECT
    row_number() OVER (ORDER BY order_purchase_timestamp NULLS FIRST, order_id) AS order_sk,
    order_id, customer_sk, product_sk, review_sk, customer_id, product_id, order_id_nk, order_status,
    order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
    order_delivered_customer_date, order_estimated_delivery_date,
    try_cast(price::VARCHAR AS DECIMAL(18, 2)) AS price,
    try_cast(freight_value::VARCHAR AS DECIMAL(18, 2)) AS freight_value,
    TIMESTAMP '2025-01-01' AS ingestion_timestamp
FROM single_orders
JOIN ${gold_dim_customer} USING (customer_id)
JOIN ${gold_dim_product} USING (product_id)
JOIN ${gold_dim_review} ON order_id_nk = order_id
