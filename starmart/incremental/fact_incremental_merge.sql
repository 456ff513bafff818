WITH latest AS (
    SELECT DISTINCT
        order_id, customer_id, product_id, order_status,
        order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
        order_delivered_customer_date, order_estimated_delivery_date,
        try_cast(price::VARCHAR AS DECIMAL(18, 2)) AS price,
        try_cast(freight_value::VARCHAR AS DECIMAL(18, 2)) AS freight_value
    FROM orders_raw
    WHERE order_id IS NOT NULL AND order_status IS NOT NULL
    QUALIFY ingestion_timestamp = max(ingestion_timestamp) OVER (PARTITION BY order_id)
),
agreed AS (SELECT * FROM latest QUALIFY count(*) OVER (PARTITION BY order_id) = 1),
applied AS (
    SELECT * FROM agreed WHERE order_status = 'unavailable' OR (customer_id IS NOT NULL AND product_id IS NOT NULL)
),
upserts AS (SELECT * FROM applied WHERE order_status != 'unavailable')
SELECT
    order_sk, order_id, customer_id, product_id, order_status,
    order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
    order_delivered_customer_date, order_estimated_delivery_date, price, freight_value, 'untouched' AS action
FROM (SELECT * FROM dw_fact_orders ANTI JOIN applied USING (order_id))
LEFT JOIN dw_dim_customer USING (customer_sk)
LEFT JOIN dw_dim_product USING (product_sk)
UNION ALL
SELECT order_sk, upserts.*, 'replaced' FROM upserts JOIN dw_fact_orders USING (order_id)
UNION ALL
SELECT (SELECT coalesce(max(order_sk), 0) FROM dw_fact_orders) + row_number() OVER (ORDER BY md5(order_id)), *, 'inserted'
FROM upserts ANTI JOIN dw_fact_orders USING (order_id)
