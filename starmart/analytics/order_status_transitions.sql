WITH changes AS (
    SELECT order_id, ingestion_timestamp AS seen, max(order_status) AS to_status
    FROM orders_raw
    WHERE order_id IS NOT NULL AND order_status IS NOT NULL
    GROUP BY order_id, seen
    QUALIFY to_status IS DISTINCT FROM lag(to_status) OVER (PARTITION BY order_id ORDER BY seen)
),
steps AS (
    SELECT
        lag(to_status) OVER history AS from_status,
        to_status,
        epoch_us(seen) - epoch_us(lag(seen) OVER history) AS waited
    FROM changes
    WINDOW history AS (PARTITION BY order_id ORDER BY seen)
)
SELECT from_status, to_status, count(*) AS transitions, sum(waited) / 1e6 / (3600 * count(*)) AS mean_hours
FROM steps
WHERE from_status IS NOT NULL
GROUP BY ALL
