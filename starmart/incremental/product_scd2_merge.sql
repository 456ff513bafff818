WITH observations AS (
    SELECT
        product_id,
        product_category_name,
        product_photos_qty AS photos_qty,
        try_cast(product_weight_g::VARCHAR AS DECIMAL(18, 2)) AS weight_g,
        try_cast(product_length_cm::VARCHAR AS DECIMAL(18, 2)) AS length_cm,
        try_cast(product_height_cm::VARCHAR AS DECIMAL(18, 2)) AS height_cm,
        try_cast(product_width_cm::VARCHAR AS DECIMAL(18, 2)) AS width_cm,
        ingestion_timestamp AS valid_from
    FROM ${loadable_rows}
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, valid_from
        ORDER BY product_category_name DESC NULLS LAST, photos_qty DESC NULLS LAST, weight_g DESC NULLS LAST,
                 length_cm DESC NULLS LAST, height_cm DESC NULLS LAST, width_cm DESC NULLS LAST
    ) = 1
),
changes AS (
    SELECT *, json_array(product_category_name, photos_qty, weight_g, length_cm, height_cm, width_cm)::VARCHAR AS state
    FROM (SELECT * EXCLUDE (ingestion_timestamp) FROM dw_dim_product UNION ALL BY NAME SELECT * FROM observations)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
),
versions AS (
    SELECT *, (row_number() OVER history)::INT AS version, lead(valid_from) OVER history AS valid_to
    FROM changes
    WINDOW history AS (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
)
SELECT
    coalesce(
        product_sk,
        (SELECT coalesce(max(product_sk), 0) FROM dw_dim_product)
            + row_number() OVER (PARTITION BY product_sk ORDER BY md5(product_id || '/' || version))
    ) AS product_sk,
    product_id, product_category_name, photos_qty, weight_g, length_cm, height_cm, width_cm,
    version, valid_from, valid_to, valid_to IS NULL AS is_current
FROM versions
