WITH entries (table_name, key_value, content) AS (
    SELECT 'customers', customer_id, to_json(entity)::VARCHAR FROM ${silver_customers} AS entity
    UNION ALL SELECT 'products', product_id, to_json(entity)::VARCHAR FROM ${silver_products} AS entity
    UNION ALL SELECT 'reviews', order_id, to_json(entity)::VARCHAR FROM ${silver_reviews} AS entity
    UNION ALL SELECT 'orders', order_id, to_json(entity)::VARCHAR FROM ${silver_orders} AS entity
),
repeated AS (
    -- Negative zero equals zero, although JSON spells it differently.
    SELECT * REPLACE (regexp_replace(content, '":-0\.0([,}])', '":0.0\1', 'g') AS content)
    FROM entries
    WHERE key_value IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY table_name, key_value) > 1
),
per_column AS (
    SELECT
        table_name, key_value, name,
        count(*) AS row_count,
        count(DISTINCT content) AS versions,
        count(DISTINCT coalesce(json_extract(content, name)::VARCHAR, 'null')) AS different
    FROM (SELECT *, unnest(json_keys(content)) AS name FROM repeated)
    GROUP BY ALL
)
SELECT
    table_name, key_value, row_count, versions,
    coalesce(string_agg(name, ',' ORDER BY name) FILTER (different > 1), '') AS differing_columns
FROM per_column
GROUP BY ALL
