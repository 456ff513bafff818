WITH timed AS (
    SELECT
        *,
        epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp) AS approval,
        epoch_us(order_delivered_carrier_date) - epoch_us(order_approved_at) AS handling,
        epoch_us(order_delivered_customer_date) - epoch_us(order_delivered_carrier_date) AS transit
    FROM ${star_orders}
    WHERE bought IS NOT NULL
)
SELECT
    product_category_name,
    purchase_month,
    count(*) AS purchased,
    count(order_approved_at) AS approved,
    count(order_delivered_carrier_date) AS shipped,
    count(order_delivered_customer_date) AS delivered,
    sum(approval) FILTER (approval >= 0) / 1e6 / (3600 * count(*) FILTER (approval >= 0)) AS approval_hours,
    sum(handling) FILTER (handling >= 0) / 1e6 / (3600 * count(*) FILTER (handling >= 0)) AS handling_hours,
    sum(transit) FILTER (transit >= 0) / 1e6 / (3600 * count(*) FILTER (transit >= 0)) AS transit_hours
FROM timed
GROUP BY ALL
