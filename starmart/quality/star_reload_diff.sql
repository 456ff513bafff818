WITH customers AS (FROM dw_dim_customer UNION ALL BY NAME SELECT *, true AS is_new FROM ${gold_dim_customer}),
products AS (FROM dw_dim_product UNION ALL BY NAME SELECT *, true AS is_new FROM ${gold_dim_product}),
reviews AS (FROM dw_dim_review UNION ALL BY NAME SELECT *, true AS is_new FROM ${gold_dim_review}),
orders AS (FROM ${star_orders} UNION ALL BY NAME SELECT *, true AS is_new FROM ${gold_load}),
entries (table_name, id, key, is_new, content) AS (
    SELECT 'dim_customer', customer_id, customer_sk, is_new,
           json_array(customer_city, customer_state, customer_zip_code_prefix)::VARCHAR
    FROM customers
    UNION ALL
    SELECT 'dim_product', product_id, product_sk, is_new,
           json_array(product_category_name, photos_qty, weight_g, length_cm, height_cm, width_cm)::VARCHAR
    FROM products
    UNION ALL
    SELECT 'dim_review', order_id_nk, review_sk, is_new,
           json_array(review_score, review_comment_title, review_comment_message,
                      review_creation_date, review_answer_timestamp)::VARCHAR
    FROM reviews
    UNION ALL
    SELECT 'fact_orders', order_id, order_sk, is_new,
           json_array(customer_id, product_id, order_status, order_purchase_timestamp, order_approved_at,
                      order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
                      price, freight_value)::VARCHAR
    FROM orders
)
SELECT
    table_name,
    count(*) FILTER (standing.key IS NULL) AS added,
    count(*) FILTER (reloaded.key IS NULL) AS removed,
    count(*) FILTER (standing.content != reloaded.content) AS changed,
    count(*) FILTER (standing.content = reloaded.content) AS unchanged,
    count(*) FILTER (standing.key != reloaded.key) AS rekeyed
FROM (FROM entries WHERE is_new IS NULL) AS standing
FULL JOIN (FROM entries WHERE is_new) AS reloaded USING (table_name, id)
GROUP BY table_name
