SELECT
    strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month,
    CASE
        WHEN order_status IS NULL THEN 'null_status'
        WHEN order_status = 'unavailable' THEN 'unavailable'
        WHEN order_id IS NULL THEN 'null_order_id'
        WHEN order_id IN (SELECT order_id FROM ${silver_orders} GROUP BY ALL HAVING count(*) > 1) THEN 'repeated_order_id'
        WHEN customer_sk IS NULL THEN 'no_customer'
        WHEN product_sk IS NULL THEN 'no_product'
        ELSE 'loaded'
    END AS outcome,
    count(*) AS row_count,
    coalesce(sum(try_cast(price::VARCHAR AS DECIMAL(18, 2))), 0)::DECIMAL(28, 2) AS price_total,
    coalesce(sum(try_cast(freight_value::VARCHAR AS DECIMAL(18, 2))), 0)::DECIMAL(28, 2) AS freight_total
FROM orders_raw
LEFT JOIN ${gold_dim_customer} USING (customer_id)
LEFT JOIN ${gold_dim_product} USING (product_id)
GROUP BY 1, 2
