WITH stages AS (
    SELECT
        order_sk,
        order_id,
        unnest([1, 2, 3, 4]) AS step,
        unnest(['order_purchase_timestamp', 'order_approved_at',
                'order_delivered_carrier_date', 'order_delivered_customer_date']) AS stage,
        unnest([order_purchase_timestamp, order_approved_at,
                order_delivered_carrier_date, order_delivered_customer_date]) AS reached
    FROM dw_fact_orders
)
SELECT
    order_id,
    stage,
    lag(stage) OVER lifecycle AS previous_stage,
    (epoch_us(lag(reached) OVER lifecycle) - epoch_us(reached)) // 1000000 AS seconds_early
FROM stages
WHERE reached IS NOT NULL
WINDOW lifecycle AS (PARTITION BY order_sk ORDER BY step)
QUALIFY reached < lag(reached) OVER lifecycle
