WITH versions (entity, key_value, seen) AS (
    SELECT 'customer', customer_id, min(ingestion_timestamp)
    FROM ${loadable_rows}
    GROUP BY customer_id, customer_city, customer_state, customer_zip_code_prefix
    UNION ALL
    SELECT 'product', product_id, min(ingestion_timestamp)
    FROM ${loadable_rows}
    GROUP BY product_id, product_category_name, product_photos_qty,
             product_weight_g, product_length_cm, product_height_cm, product_width_cm
)
SELECT entity, key_value, count(*) AS versions, min(seen) AS first_seen, list(seen ORDER BY seen)[2] AS conflict_since
FROM versions
WHERE key_value IS NOT NULL
GROUP BY entity, key_value
HAVING count(*) > 1
