WITH order_days AS (
    SELECT
        customer_state, price, arrived, promised,
        unnest(generate_series(bought, least(arrived, max(bought) OVER ()), INTERVAL 1 DAY))::DATE AS day
    FROM ${star_orders}
    WHERE bought IS NOT NULL AND order_status IS DISTINCT FROM 'canceled'
)
SELECT
    customer_state,
    day,
    count(*) AS open_orders,
    count(*) FILTER (promised < day) AS overdue_orders,
    coalesce(sum(price), 0)::DECIMAL(28, 2) AS open_value
FROM order_days
WHERE arrived IS NULL OR arrived > day
GROUP BY ALL
