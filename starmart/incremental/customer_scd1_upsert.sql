WITH winners AS (
    SELECT * FROM ${staged_addresses}
    QUALIFY ingestion_timestamp = max(ingestion_timestamp) OVER (PARTITION BY customer_id)
),
updated AS (
    SELECT stored.customer_sk, winners.*
    FROM winners
    JOIN dw_dim_customer AS stored USING (customer_id)
    WHERE winners.customer_city IS DISTINCT FROM stored.customer_city
       OR winners.customer_state IS DISTINCT FROM stored.customer_state
       OR winners.customer_zip_code_prefix IS DISTINCT FROM stored.customer_zip_code_prefix
)
SELECT *, 'updated' AS action FROM updated
UNION ALL
SELECT *, 'unchanged' FROM dw_dim_customer ANTI JOIN updated USING (customer_id)
UNION ALL
SELECT (SELECT coalesce(max(customer_sk), 0) FROM dw_dim_customer) + row_number() OVER (ORDER BY md5(customer_id)),
       *, 'inserted'
FROM winners ANTI JOIN dw_dim_customer USING (customer_id)
