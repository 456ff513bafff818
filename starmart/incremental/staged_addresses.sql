-- The one address that counts per customer and load.
SELECT * FROM customer_staging
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id, ingestion_timestamp
    ORDER BY customer_city DESC NULLS LAST, customer_state DESC NULLS LAST, customer_zip_code_prefix DESC NULLS LAST
) = 1
