-- The streamed customer dimension without the keys of new customers, which depend on the batches.
SELECT * REPLACE (max(customer_sk) OVER (PARTITION BY customer_id) AS customer_sk)
FROM (SELECT * FROM dw_dim_customer UNION ALL BY NAME SELECT * FROM customer_staging)
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY ingestion_timestamp DESC NULLS LAST, customer_city DESC NULLS LAST,
             customer_state DESC NULLS LAST, customer_zip_code_prefix DESC NULLS LAST
) = 1
