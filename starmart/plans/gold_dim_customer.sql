WITH members AS (
    SELECT * FROM ${silver_customers}
    WHERE customer_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
)
SELECT row_number() OVER (ORDER BY md5(customer_id)) AS customer_sk, *, TIMESTAMP '2025-01-01' AS ingestion_timestamp
FROM members
