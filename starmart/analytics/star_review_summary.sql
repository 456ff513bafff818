SELECT
    product_category_name,
    count(*) FILTER (review_score = 1) AS score_1,
    count(*) FILTER (review_score = 2) AS score_2,
    count(*) FILTER (review_score = 3) AS score_3,
    count(*) FILTER (review_score = 4) AS score_4,
    count(*) FILTER (review_score = 5) AS score_5,
    count(*) FILTER (review_score NOT IN (1, 2, 3, 4, 5)) AS other_score,
    count(*) FILTER (review_score IS NULL) AS unscored,
    count(*) FILTER (review_comment_message != 'Não informado') AS with_message,
    sum(waited) / 1e6 / (3600 * count(waited)) AS mean_answer_hours
FROM (SELECT *, epoch_us(review_answer_timestamp) - epoch_us(review_creation_date) AS waited FROM ${star_orders})
GROUP BY ALL
