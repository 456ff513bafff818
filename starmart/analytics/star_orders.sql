-- Every fact row with the attributes of its three dimensions and the dates of its times.
SELECT
    fact.*,
    customers.* EXCLUDE (customer_sk, ingestion_timestamp),
    products.* EXCLUDE (product_sk, ingestion_timestamp),
    reviews.* EXCLUDE (review_sk, ingestion_timestamp),
    strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month,
    order_purchase_timestamp::DATE AS bought,
    order_delivered_customer_date::DATE AS arrived,
    order_estimated_delivery_date::DATE AS promised
FROM dw_fact_orders AS fact
LEFT JOIN dw_dim_customer AS customers USING (customer_sk)
LEFT JOIN dw_dim_product AS products USING (product_sk)
LEFT JOIN dw_dim_review AS reviews USING (review_sk)
