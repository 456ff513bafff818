SELECT order_status, count(*) AS order_count, count(review_score) AS scored_orders, avg(review_score) AS mean_score
FROM ${star_orders}
GROUP BY order_status
