SELECT
    grain,
    date_trunc(grain, order_purchase_timestamp)::DATE AS period_start,
    count(*) AS order_count,
    count(DISTINCT customer_sk) AS customers,
    coalesce(sum(price), 0)::DECIMAL(28, 2) AS revenue,
    coalesce(sum(freight_value), 0)::DECIMAL(28, 2) AS freight,
    avg(price) AS mean_price
FROM (SELECT *, unnest(['day', 'week', 'month', 'year']) AS grain FROM dw_fact_orders)
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY ALL
