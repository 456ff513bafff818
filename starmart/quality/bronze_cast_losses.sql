WITH texts AS (
    SELECT column_name, trim(cell, ' ') AS text
    FROM order_records
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date,
        order_estimated_delivery_date, review_creation_date, review_answer_timestamp
    ))
),
fates AS (
    SELECT
        column_name,
        CASE
            WHEN text IS NULL OR lower(text) IN ('', 'nan') THEN 'missing'
            WHEN try_cast(text[:10] AS DATE) >= DATE '0001-01-01' AND regexp_full_match(
                text, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?'
            ) THEN 'converted'
            ELSE 'lost'
        END AS fate
    FROM texts
    UNION ALL
    SELECT
        'product_photos_qty',
        CASE
            WHEN product_photos_qty IS NULL OR isnan(product_photos_qty) THEN 'missing'
            WHEN trunc(product_photos_qty) BETWEEN -2147483648 AND 2147483647 THEN 'converted'
            ELSE 'lost'
        END
    FROM order_records
)
SELECT
    column_name,
    count(*) FILTER (fate = 'missing') AS missing,
    count(*) FILTER (fate = 'converted') AS converted,
    count(*) FILTER (fate = 'lost') AS lost
FROM fates
GROUP BY column_name
