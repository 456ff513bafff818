WITH dated AS (SELECT *, ingestion_timestamp::DATE AS day FROM orders_raw),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM dated),
daily AS (
    SELECT
        day,
        count(DISTINCT ingestion_timestamp) AS loads,
        count(ingestion_timestamp) AS row_count,
        count(*) FILTER (day - order_purchase_timestamp::DATE > 90) AS late_rows
    FROM days
    LEFT JOIN dated USING (day)
    GROUP BY day
),
compared AS (
    SELECT this.*, avg(earlier.row_count) AS usual_rows
    FROM daily AS this
    LEFT JOIN daily AS earlier ON this.day - earlier.day IN (7, 14, 21, 28)
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN row_count = 0 THEN 'silent'
        WHEN row_count < usual_rows / 2 THEN 'low'
        WHEN row_count > usual_rows * 2 THEN 'high'
        ELSE 'normal'
    END AS verdict
FROM compared
