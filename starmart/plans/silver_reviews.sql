SELECT DISTINCT * EXCLUDE (ingestion_timestamp) FROM ${filled_reviews}
