SELECT order_sk, order_id, 'customer_sk' AS column_name, customer_sk AS missing_key
FROM dw_fact_orders ANTI JOIN dw_dim_customer USING (customer_sk)
UNION ALL
SELECT order_sk, order_id, 'product_sk', product_sk FROM dw_fact_orders ANTI JOIN dw_dim_product USING (product_sk)
UNION ALL
SELECT order_sk, order_id, 'review_sk', review_sk FROM dw_fact_orders ANTI JOIN dw_dim_review USING (review_sk)
