SELECT * FROM dw_dim_product
UNION ALL
SELECT * REPLACE (
    (SELECT coalesce(max(product_sk), 0) FROM dw_dim_product) + row_number() OVER (ORDER BY md5(product_id)) AS product_sk
)
FROM ${gold_dim_product} ANTI JOIN dw_dim_product USING (product_id)
