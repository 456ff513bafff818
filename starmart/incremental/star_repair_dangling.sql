SELECT DISTINCT
    'dim_' || replace(column_name, '_sk', '') AS table_name,
    missing_key AS surrogate_key,
    'unknown:' || missing_key AS natural_key
FROM ${check_foreign_keys}
