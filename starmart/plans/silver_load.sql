WITH keys AS (
    SELECT 'customers' AS table_name, customer_id AS key FROM ${silver_customers}
    UNION ALL SELECT 'products', product_id FROM ${silver_products}
    UNION ALL SELECT 'reviews', order_id FROM ${silver_reviews}
    UNION ALL SELECT 'orders', order_id FROM ${silver_orders}
),
counted AS (SELECT table_name, key, count(*) AS n FROM keys GROUP BY ALL)
SELECT
    table_name,
    coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (key IS NULL), 0)::BIGINT AS null_key_rows,
    count(key) AS distinct_keys,
    count(key) FILTER (n > 1) AS repeated_keys
FROM (VALUES ('customers'), ('products'), ('reviews'), ('orders')) AS names (table_name)
LEFT JOIN counted USING (table_name)
GROUP BY table_name
