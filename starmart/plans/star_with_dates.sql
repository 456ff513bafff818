SELECT
    strftime(bought, '%Y-%m') AS year_month,
    week(bought)::INTEGER AS week,
    customer_state,
    product_category_name,
    count(*) AS order_count,
    coalesce(sum(price), 0)::DECIMAL(28, 2) AS revenue,
    coalesce(sum(freight_value), 0)::DECIMAL(28, 2) AS freight,
    avg(review_score) AS mean_score
FROM ${star_orders}
GROUP BY ALL
