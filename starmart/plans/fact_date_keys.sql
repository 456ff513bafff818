SELECT order_sk, order_id, date_sk, year_month, week
FROM dw_fact_orders
LEFT JOIN ${dim_date} ON date = order_purchase_timestamp::DATE
