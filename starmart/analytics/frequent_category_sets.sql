WITH RECURSIVE items AS (
    SELECT DISTINCT customer_sk, product_category_name AS category
    FROM ${star_orders}
    WHERE product_category_name IS NOT NULL
),
base AS (SELECT count(DISTINCT customer_sk) AS buyers FROM items),
held (customer_sk, members) AS (
    SELECT DISTINCT customer_sk, []::VARCHAR[] FROM items
    UNION ALL
    SELECT customer_sk, list_append(members, category)
    FROM held
    JOIN items USING (customer_sk)
    WHERE len(members) = 0 OR category > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, category) >= (SELECT greatest(5, buyers / 200) FROM base)
)
SELECT
    array_to_string(members, '|') AS categories,
    len(members)::INT AS set_size,
    count(*) AS customers,
    count(*) / (SELECT buyers FROM base) AS support
FROM held
WHERE len(members) > 0
GROUP BY members
