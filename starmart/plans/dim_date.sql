WITH moments AS (
    SELECT unnest([order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                   order_delivered_customer_date, order_estimated_delivery_date])::DATE AS moment
    FROM dw_fact_orders
),
days AS (SELECT unnest(generate_series(min(moment), max(moment), INTERVAL 1 DAY))::DATE AS date FROM moments)
SELECT
    strftime(date, '%Y%m%d')::BIGINT AS date_sk,
    date,
    year(date)::INT AS year,
    strftime(date, '%Y-%m') AS year_month,
    day(date)::INT AS day,
    week(date)::INT AS week
FROM days
