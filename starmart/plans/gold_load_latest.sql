WITH latest AS (
    SELECT DISTINCT
        order_id, customer_id, product_id, order_status,
        order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
        order_delivered_customer_date, order_estimated_delivery_date, price, freight_value
    FROM orders_raw
    WHERE order_status IS NOT NULL
    QUALIFY ingestion_timestamp = max(ingestion_timestamp) OVER (PARTITION BY order_id)
),
single_orders AS (
    SELECT * FROM latest WHERE order_status != 'unavailable' QUALIFY count(*) OVER (PARTITION BY order_id) = 1
),
customers AS (
    SELECT DISTINCT customer_id, dense_rank() OVER (ORDER BY md5(customer_id)) AS customer_sk FROM ${loadable_rows}
),
products AS (
    SELECT DISTINCT product_id, dense_rank() OVER (ORDER BY md5(product_id)) AS product_sk FROM ${loadable_rows}
),
reviews AS (SELECT DISTINCT order_id, dense_rank() OVER (ORDER BY md5(order_id)) AS review_sk FROM ${loadable_rows})
SELECT
    row_number() OVER (ORDER BY order_purchase_timestamp NULLS FIRST, order_id) AS order_sk,
    order_id, customer_sk, product_sk, review_sk, customer_id, product_id, order_id AS order_id_nk, order_status,
    order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
    order_delivered_customer_date, order_estimated_delivery_date,
    try_cast(price::VARCHAR AS DECIMAL(18, 2)) AS price,
    try_cast(freight_value::VARCHAR AS DECIMAL(18, 2)) AS freight_value,
    TIMESTAMP '2025-01-01' AS ingestion_timestamp
FROM single_orders
JOIN customers USING (customer_id)
JOIN products USING (product_id)
JOIN reviews USING (order_id)
