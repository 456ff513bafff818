SELECT
    order_id, purchase_month, order_status,
    order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
    order_delivered_customer_date, order_estimated_delivery_date, price, freight_value,
    customer_id, customer_city, customer_state, customer_zip_code_prefix,
    product_id, product_category_name, photos_qty, weight_g, length_cm, height_cm, width_cm,
    review_score, review_comment_title, review_comment_message, review_creation_date, review_answer_timestamp
FROM ${star_orders}
