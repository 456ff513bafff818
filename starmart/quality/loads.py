"""Load audits: bronze ingestion volume monitoring and star schema diffs across reloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.constraints import with_table_name
from starmart.operators.days import get_date_range, fill_missing_days
from starmart.operators.rows import preview
from starmart.operators.star import StarSchema
from starmart.runtime import union_all
from starmart.tables import FACT_ORDERS, GOLD_TABLES, INGESTION_TIMESTAMP, TableSpec


def get_latest_rows(bronze: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` most recently ingested rows in one scan, keeping at most that many per task."""
    return preview(bronze, limit, [F.desc(INGESTION_TIMESTAMP), *bronze.columns])


def monitor_load_volumes(
    bronze: DataFrame,
    lookback_weeks: int = 4,
    factor: int = 2,
    late_after_days: int = 90,
) -> DataFrame:
    """Compare daily bronze ingestion volume with a rolling baseline, from the first load to the last.

    ``usual_rows`` is the mean for the same weekday over the previous ``lookback_weeks``. A day is ``silent`` if it
    has no rows, and ``low`` or ``high`` if it deviates from the baseline by more than a factor of ``factor``.
    Late rows were ingested more than ``late_after_days`` days after purchase.
    """
    dated_df = bronze.selectExpr("*", f"to_date({INGESTION_TIMESTAMP}) AS day")
    daily_df = dated_df.groupBy(F.lit("bronze").alias("feed"), "day").agg(
        F.expr(f"count(DISTINCT {INGESTION_TIMESTAMP}) AS loads"),
        F.expr("count(*) AS row_count"),
        F.expr(
            f"count_if(datediff(day, order_purchase_timestamp) > {late_after_days}) AS late_rows"
        ),
    )
    baseline_window = f"OVER (PARTITION BY dayofweek(day) ORDER BY day ROWS BETWEEN {lookback_weeks} PRECEDING AND 1 PRECEDING)"
    status_sql = f"""CASE
        WHEN row_count = 0 THEN 'silent'
        WHEN row_count * {factor} < usual_rows THEN 'low'
        WHEN row_count > usual_rows * {factor} THEN 'high'
        ELSE 'normal'
    END AS verdict"""
    all_days_df = fill_missing_days(
        daily_df, ["feed"], *get_date_range(dated_df, "day")
    ).drop("feed")
    return all_days_df.selectExpr(
        "*", f"avg(row_count) {baseline_window} AS usual_rows"
    ).selectExpr("*", status_sql)


def diff_star_schemas(before: StarSchema, after: StarSchema) -> DataFrame:
    """Count added, removed, changed, unchanged and rekeyed rows per table, matching on the natural key."""
    return union_all(
        with_table_name(spec.name, _diff_table(before, after, spec))
        for spec in GOLD_TABLES
    )


def _diff_table(before: StarSchema, after: StarSchema, spec: TableSpec) -> DataFrame:
    hashes_df = union_all(
        [_fingerprints(before, spec, "old"), _fingerprints(after, spec, "new")],
        fill_missing=True,
    )
    paired_df = hashes_df.groupBy(spec.natural_key).agg(
        *(F.expr(f"max({name}) AS {name}") for name in hashes_df.columns[1:])
    )
    return paired_df.selectExpr(
        "count_if(old_content IS NULL) AS added",
        "count_if(new_content IS NULL) AS removed",
        "count_if(old_content != new_content) AS changed",
        "count_if(old_content = new_content) AS unchanged",
        "count_if(old_key != new_key) AS rekeyed",
    )


def _fingerprints(star: StarSchema, spec: TableSpec, prefix: str) -> DataFrame:
    """Return each row's keys and a content hash, which avoids shuffling long text columns.

    Dimension references are hashed by natural key.
    """
    dimension_keys = ["customer_id", "product_id"] if spec is FACT_ORDERS else []
    hash_sql = f"xxhash64(to_json(struct({', '.join(f'string({name})' for name in (*dimension_keys, *spec.attributes))})))"
    return star.attach(star.table(spec), *dimension_keys).selectExpr(
        spec.natural_key,
        f"{spec.surrogate_key} AS {prefix}_key",
        f"{hash_sql} AS {prefix}_content",
    )
