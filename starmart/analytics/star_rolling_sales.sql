WITH orders AS (SELECT customer_state, customer_sk, bought, price FROM ${star_orders} WHERE bought IS NOT NULL),
calendar AS (
    SELECT state, unnest((SELECT generate_series(min(bought), max(bought), INTERVAL 1 DAY) FROM orders))::DATE AS day
    FROM (SELECT DISTINCT customer_state AS state FROM orders)
)
SELECT
    state AS customer_state,
    day,
    count(*) FILTER (bought = day) AS order_count,
    coalesce(sum(price) FILTER (bought > day - 7), 0)::DECIMAL(28, 2) AS revenue_7d,
    count(DISTINCT customer_sk) AS customers_28d
FROM calendar
LEFT JOIN orders ON customer_state IS NOT DISTINCT FROM state AND bought BETWEEN day - 27 AND day
GROUP BY state, day
