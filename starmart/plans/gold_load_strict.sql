WITH orders AS ${silver_orders},
checked (table_name, column_name, key_value) AS (
    SELECT 'dim_customer', 'customer_id', customer_id FROM ${silver_customers}
    UNION ALL SELECT 'dim_product', 'product_id', product_id FROM ${silver_products}
    UNION ALL SELECT 'dim_review', 'order_id_nk', order_id FROM ${silver_reviews}
    UNION ALL SELECT 'fact_orders', 'order_id', order_id FROM orders
    UNION ALL SELECT 'fact_orders', 'customer_sk', NULL FROM orders WHERE customer_id IS NULL
    UNION ALL SELECT 'fact_orders', 'product_sk', NULL FROM orders WHERE product_id IS NULL
    UNION ALL SELECT 'fact_orders', 'review_sk', NULL FROM orders WHERE order_id IS NULL
)
SELECT table_name, column_name, if(key_value IS NULL, 'not_null', 'unique') AS rule, key_value, count(*) AS row_count
FROM checked
GROUP BY table_name, column_name, key_value
HAVING key_value IS NULL OR count(*) > 1
