WITH members AS (
    SELECT * FROM ${silver_reviews}
    WHERE order_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY order_id) = 1
)
SELECT
    row_number() OVER (ORDER BY md5(order_id)) AS review_sk,
    order_id AS order_id_nk,
    try_cast(review_score::VARCHAR AS DECIMAL(18, 2)) AS review_score,
    review_comment_title,
    review_comment_message,
    review_creation_date,
    review_answer_timestamp,
    TIMESTAMP '2025-01-01' AS ingestion_timestamp
FROM members
