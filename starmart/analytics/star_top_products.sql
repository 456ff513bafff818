WITH sales AS (
    SELECT
        year(bought)::INT AS purchase_year,
        product_category_name,
        product_id,
        count(*) AS order_count,
        coalesce(sum(price), 0)::DECIMAL(28, 2) AS revenue
    FROM ${star_orders}
    WHERE bought IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    purchase_year,
    product_category_name,
    (row_number() OVER (market ORDER BY revenue DESC, product_id))::INT AS place,
    product_id,
    order_count,
    revenue,
    revenue::DOUBLE / nullif(sum(revenue) OVER market, 0)::DOUBLE AS revenue_share
FROM sales
WINDOW market AS (PARTITION BY purchase_year, product_category_name)
QUALIFY place <= 10
