WITH customers AS (
    SELECT
        customer_sk,
        (max(max(order_purchase_timestamp::DATE)) OVER () - max(order_purchase_timestamp::DATE))::INT AS recency_days,
        count(*) AS order_count,
        coalesce(sum(price), 0)::DECIMAL(28, 2) AS revenue
    FROM dw_fact_orders
    WHERE order_purchase_timestamp IS NOT NULL
    GROUP BY customer_sk
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS m_score
FROM customers
