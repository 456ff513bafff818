SELECT DISTINCT customer_id, customer_city, customer_state, customer_zip_code_prefix
FROM ${loadable_rows}
