-- The review fields of every loadable row, with missing texts filled.
SELECT
    order_id,
    review_score,
    CASE WHEN lower(trim(review_comment_title, ' ')) NOT IN ('', 'nan') THEN review_comment_title
         ELSE 'Não informado' END AS review_comment_title,
    CASE WHEN lower(trim(review_comment_message, ' ')) NOT IN ('', 'nan') THEN review_comment_message
         ELSE 'Não informado' END AS review_comment_message,
    review_creation_date,
    review_answer_timestamp,
    ingestion_timestamp
FROM ${loadable_rows}
