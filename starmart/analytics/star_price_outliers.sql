WITH quartiles AS (
    SELECT
        product_sk,
        list(price ORDER BY price)[ceil(count(*) / 4)::INT] AS lower_quartile,
        list(price ORDER BY price)[ceil(count(*) * 3 / 4)::INT] AS upper_quartile
    FROM dw_fact_orders
    WHERE price IS NOT NULL
    GROUP BY product_sk
    HAVING count(*) >= 8
)
SELECT order_id, product_sk, price, lower_quartile, upper_quartile
FROM dw_fact_orders
JOIN quartiles USING (product_sk)
WHERE greatest(lower_quartile - price, price - upper_quartile) > 3 * (upper_quartile - lower_quartile)
