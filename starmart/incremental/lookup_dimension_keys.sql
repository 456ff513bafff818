SELECT order_id, customer_id, product_id, customer_sk, product_sk, review_sk
FROM ${loadable_rows}
LEFT JOIN dw_dim_customer USING (customer_id)
LEFT JOIN dw_dim_product USING (product_id)
LEFT JOIN dw_dim_review ON order_id_nk = order_id
