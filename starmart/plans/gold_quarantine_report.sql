WITH candidates (table_name, key, missing_member) AS (
    SELECT 'dim_customer', customer_id, NULL FROM ${silver_customers}
    UNION ALL SELECT 'dim_product', product_id, NULL FROM ${silver_products}
    UNION ALL SELECT 'dim_review', order_id, NULL FROM ${silver_reviews}
    UNION ALL
    SELECT
        'fact_orders',
        order_id,
        CASE WHEN customer_sk IS NULL THEN 'no_customer' WHEN product_sk IS NULL THEN 'no_product' END
    FROM ${silver_orders}
    LEFT JOIN ${gold_dim_customer} USING (customer_id)
    LEFT JOIN ${gold_dim_product} USING (product_id)
),
judged AS (
    SELECT
        table_name,
        CASE
            WHEN key IS NULL THEN 'null_key'
            WHEN count(*) OVER (PARTITION BY table_name, key) > 1 THEN 'repeated_key'
            ELSE missing_member
        END AS reason
    FROM candidates
)
SELECT table_name, reason, count(*) AS row_count FROM judged WHERE reason IS NOT NULL GROUP BY ALL
