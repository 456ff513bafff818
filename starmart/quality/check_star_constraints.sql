WITH keys (table_name, column_name, key_value) AS (
    SELECT 'dim_customer', unnest(['customer_sk', 'customer_id']), unnest([customer_sk::VARCHAR, customer_id])
    FROM dw_dim_customer
    UNION ALL
    SELECT 'dim_product', unnest(['product_sk', 'product_id']), unnest([product_sk::VARCHAR, product_id])
    FROM dw_dim_product
    UNION ALL
    SELECT 'dim_review', unnest(['review_sk', 'order_id_nk']), unnest([review_sk::VARCHAR, order_id_nk])
    FROM dw_dim_review
    UNION ALL
    SELECT 'fact_orders', unnest(['order_sk', 'order_id']), unnest([order_sk::VARCHAR, order_id])
    FROM dw_fact_orders
)
SELECT table_name, column_name, if(key_value IS NULL, 'not_null', 'unique') AS rule, key_value, count(*) AS row_count
FROM keys
GROUP BY table_name, column_name, key_value
HAVING key_value IS NULL OR count(*) > 1
UNION ALL
SELECT 'fact_orders', column_name, if(missing_key IS NULL, 'not_null', 'foreign_key'), missing_key::VARCHAR, count(*)
FROM ${check_foreign_keys}
GROUP BY column_name, missing_key
