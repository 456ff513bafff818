WITH texts AS (
    SELECT if(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR = '-0.0', '0.0', COLUMNS(*)::VARCHAR) AS '\0'
    FROM orders_raw
)
SELECT
    column_name,
    count(*) AS row_count,
    count(*) - count(cell) AS null_count,
    count(*) FILTER (lower(trim(cell, ' ')) IN ('', 'nan')) AS disguised_count,
    count(DISTINCT cell) AS distinct_count
FROM texts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
