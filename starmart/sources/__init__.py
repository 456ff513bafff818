"""Data sources and sinks: the paginated API, Parquet folders and relational databases."""
