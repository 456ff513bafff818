WITH members AS (
    SELECT * FROM ${silver_products}
    WHERE product_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY product_id) = 1
)
SELECT
    row_number() OVER (ORDER BY md5(product_id)) AS product_sk,
    product_id,
    product_category_name,
    photos_qty,
    try_cast(weight_g::VARCHAR AS DECIMAL(18, 2)) AS weight_g,
    try_cast(length_cm::VARCHAR AS DECIMAL(18, 2)) AS length_cm,
    try_cast(height_cm::VARCHAR AS DECIMAL(18, 2)) AS height_cm,
    try_cast(width_cm::VARCHAR AS DECIMAL(18, 2)) AS width_cm,
    TIMESTAMP '2025-01-01' AS ingestion_timestamp
FROM members
