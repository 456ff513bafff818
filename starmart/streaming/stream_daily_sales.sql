WITH sales AS (
    SELECT DISTINCT order_id, product_id, order_purchase_timestamp, try_cast(price::VARCHAR AS DECIMAL(18, 2)) AS price
    FROM ${loadable_rows}
    WHERE order_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
)
SELECT
    order_purchase_timestamp::DATE AS purchase_date,
    product_category_name,
    count(*) AS sale_count,
    coalesce(sum(price), 0)::DECIMAL(28, 2) AS revenue
FROM sales
LEFT JOIN dw_dim_product USING (product_id)
GROUP BY ALL
