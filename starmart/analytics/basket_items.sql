-- Each order's set of products.
SELECT DISTINCT order_id, product_id FROM ${loadable_rows} WHERE order_id IS NOT NULL AND product_id IS NOT NULL
