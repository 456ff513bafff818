WITH observed AS (
    SELECT order_id AS order_id_nk,
           * EXCLUDE (order_id) REPLACE (try_cast(review_score::VARCHAR AS DECIMAL(18, 2)) AS review_score)
    FROM ${filled_reviews}
    WHERE order_id IS NOT NULL
),
winners AS (
    SELECT * EXCLUDE (ingestion_timestamp) FROM observed
    QUALIFY row_number() OVER (
        PARTITION BY order_id_nk
        ORDER BY ingestion_timestamp DESC, review_answer_timestamp DESC NULLS LAST, review_creation_date DESC NULLS LAST,
                 review_score DESC NULLS LAST, review_comment_title DESC, review_comment_message DESC
    ) = 1
),
stored AS (SELECT * EXCLUDE (ingestion_timestamp) FROM dw_dim_review),
changed AS (SELECT * FROM winners EXCEPT SELECT * EXCLUDE (review_sk) FROM stored)
SELECT *, 'unchanged' AS action FROM stored ANTI JOIN changed USING (order_id_nk)
UNION ALL
SELECT review_sk, changed.*, 'updated' FROM changed JOIN stored USING (order_id_nk)
UNION ALL
SELECT (SELECT coalesce(max(review_sk), 0) FROM stored) + row_number() OVER (ORDER BY md5(order_id_nk)), *, 'inserted'
FROM changed ANTI JOIN stored USING (order_id_nk)
