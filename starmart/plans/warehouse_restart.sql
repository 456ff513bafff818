WITH members (phase, table_name, key, price) AS (
    SELECT 'stopped', 'dim_customer', customer_sk, NULL FROM dw_dim_customer
    UNION ALL SELECT 'stopped', 'dim_product', product_sk, NULL FROM dw_dim_product
    UNION ALL SELECT 'stopped', 'dim_review', review_sk, NULL FROM dw_dim_review
    UNION ALL SELECT 'stopped', 'fact_orders', order_sk, price FROM dw_fact_orders
    UNION ALL SELECT 'restarted', 'dim_customer', customer_sk, NULL FROM ${gold_dim_customer}
    UNION ALL SELECT 'restarted', 'dim_product', product_sk, NULL FROM ${gold_dim_product}
    UNION ALL SELECT 'restarted', 'dim_review', review_sk, NULL FROM ${gold_dim_review}
    UNION ALL SELECT 'restarted', 'fact_orders', order_sk, price FROM ${gold_load}
),
lines AS (
    SELECT phase, unnest(['dim_customer', 'dim_product', 'dim_review', 'fact_orders']) AS table_name
    FROM (VALUES ('stopped'), ('restarted')) AS phases (phase)
)
SELECT
    phase,
    table_name,
    count(key) AS row_count,
    max(key) AS max_key,
    if(table_name = 'fact_orders', coalesce(sum(price), 0), NULL)::DECIMAL(28, 2) AS price_total
FROM lines
LEFT JOIN members USING (phase, table_name)
GROUP BY phase, table_name
