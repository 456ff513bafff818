WITH products AS (
    SELECT product_id, coalesce(sum(price) FILTER (price > 0), 0)::DECIMAL(28, 2) AS revenue
    FROM dw_dim_product
    LEFT JOIN dw_fact_orders USING (product_sk)
    GROUP BY product_sk, product_id
)
SELECT
    product_id,
    row_number() OVER ranking AS place,
    revenue,
    (sum(revenue) OVER ranking)::DECIMAL(28, 2) AS cumulative_revenue,
    CASE
        WHEN cumulative_revenue - revenue < 0.80 * sum(revenue) OVER () THEN 'A'
        WHEN cumulative_revenue - revenue < 0.95 * sum(revenue) OVER () THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM products
WINDOW ranking AS (ORDER BY revenue DESC, product_id ROWS UNBOUNDED PRECEDING)
