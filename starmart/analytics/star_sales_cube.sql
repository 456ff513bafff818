SELECT
    grouping(customer_state, product_category_name, purchase_year)::INT AS rolled_up,
    customer_state,
    product_category_name,
    purchase_year,
    count(*) AS order_count,
    count(DISTINCT customer_sk) AS customers,
    coalesce(sum(price), 0)::DECIMAL(28, 2) AS revenue,
    coalesce(sum(freight_value), 0)::DECIMAL(28, 2) AS freight
FROM (SELECT *, year(bought)::INT AS purchase_year FROM ${star_orders})
GROUP BY CUBE (customer_state, product_category_name, purchase_year)
HAVING count(*) > 0
