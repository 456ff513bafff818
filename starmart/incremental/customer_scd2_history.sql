WITH changes AS (
    SELECT *, json_array(customer_city, customer_state, customer_zip_code_prefix)::VARCHAR AS address
    FROM ${staged_addresses}
    QUALIFY address IS DISTINCT FROM lag(address) OVER (PARTITION BY customer_id ORDER BY ingestion_timestamp)
)
SELECT
    customer_id,
    (row_number() OVER history)::INT AS version,
    customer_city,
    customer_state,
    customer_zip_code_prefix,
    ingestion_timestamp AS valid_from,
    lead(ingestion_timestamp) OVER history AS valid_to,
    valid_to IS NULL AS is_current
FROM changes
WINDOW history AS (PARTITION BY customer_id ORDER BY ingestion_timestamp)
