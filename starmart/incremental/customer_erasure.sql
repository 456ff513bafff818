WITH purchases AS (
    SELECT customer_id, order_purchase_timestamp FROM orders_raw
    UNION ALL
    SELECT customer_id, order_purchase_timestamp FROM dw_fact_orders JOIN dw_dim_customer USING (customer_sk)
),
erased AS (
    SELECT customer_id FROM purchases GROUP BY customer_id HAVING max(order_purchase_timestamp) < '2018-01-01'
),
orders_left AS (
    FROM dw_fact_orders ANTI JOIN (FROM dw_dim_customer SEMI JOIN erased USING (customer_id)) USING (customer_sk)
),
remaining (table_name, key_value) AS (
    SELECT 'orders_raw', customer_id FROM orders_raw ANTI JOIN erased USING (customer_id)
    UNION ALL SELECT 'customer_staging', customer_id FROM customer_staging ANTI JOIN erased USING (customer_id)
    UNION ALL SELECT 'dw_dim_customer', customer_id FROM dw_dim_customer ANTI JOIN erased USING (customer_id)
    UNION ALL SELECT 'dw_fact_orders', order_id FROM orders_left
    UNION ALL
    SELECT 'dw_dim_review', order_id_nk
    FROM dw_dim_review
    ANTI JOIN (SELECT review_sk FROM dw_fact_orders EXCEPT SELECT review_sk FROM orders_left) USING (review_sk)
)
SELECT table_name, key_value, count(*) AS row_count FROM remaining GROUP BY ALL
