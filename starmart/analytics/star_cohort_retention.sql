WITH orders AS (
    SELECT
        customer_sk,
        price,
        date_trunc('month', order_purchase_timestamp)::DATE AS month,
        min(month) OVER (PARTITION BY customer_sk) AS cohort_month
    FROM dw_fact_orders
    WHERE order_purchase_timestamp IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_sk) AS cohort_size FROM orders GROUP BY ALL)
SELECT
    cohort_month,
    date_diff('month', cohort_month, month)::INT AS months_later,
    count(DISTINCT customer_sk) AS customers,
    cohort_size,
    customers / cohort_size AS retention,
    coalesce(sum(price), 0)::DECIMAL(28, 2) AS revenue
FROM orders
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
