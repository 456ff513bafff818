WITH latest AS (
    SELECT order_id, order_purchase_timestamp, order_status, try_cast(price::VARCHAR AS DECIMAL(18, 2)) AS price
    FROM orders_raw
    WHERE order_id IS NOT NULL AND order_status IS NOT NULL
    QUALIFY ingestion_timestamp = max(ingestion_timestamp) OVER (PARTITION BY order_id)
),
entries AS (
    SELECT * FROM latest
    UNION ALL
    SELECT order_id, order_purchase_timestamp, order_status, price FROM dw_fact_orders ANTI JOIN latest USING (order_id)
)
SELECT
    strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month,
    order_status,
    count(DISTINCT order_id) AS order_count,
    coalesce(sum(price), 0)::DECIMAL(28, 2) AS revenue
FROM entries
WHERE order_status != 'unavailable'
GROUP BY ALL
