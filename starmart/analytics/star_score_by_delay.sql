SELECT
    (arrived - promised)::INT AS delay_days,
    count(*) AS reviews,
    avg(review_score) AS mean_score,
    count(*) FILTER (review_score <= 2) / count(*) AS low_share
FROM ${star_orders}
WHERE review_score BETWEEN 1 AND 5
GROUP BY 1
