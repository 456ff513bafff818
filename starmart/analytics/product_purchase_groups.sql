WITH RECURSIVE items AS ${basket_items},
links AS (SELECT DISTINCT a.product_id, b.product_id AS neighbour FROM items AS a JOIN items AS b USING (order_id)),
reached (product_id, origin) AS (
    -- A group's least product is less than all its neighbours, so only such products need to spread.
    SELECT product_id, product_id FROM links GROUP BY product_id HAVING product_id = min(neighbour)
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (product_id) WHERE neighbour > origin
)
SELECT product_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY product_id
