WITH uses AS (
    SELECT DISTINCT
        review_sk, review_score, unnest(regexp_extract_all(lower(review_comment_message), '[\p{L}\p{M}]+')) AS term
    FROM dw_dim_review
    WHERE review_score BETWEEN 1 AND 5 AND review_comment_message != 'Não informado'
)
SELECT term, count(*) AS reviews, count(*) FILTER (review_score <= 2) AS low_reviews, avg(review_score) AS mean_score
FROM uses
GROUP BY term
HAVING count(*) >= 5
