"""Column-level audits for missing values and type conversions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import is_missing_text, sql_text
from starmart.functions.times import seconds_between
from starmart.operators.columns import localize_timestamps
from starmart.plans.bronze import type_records
from starmart.tables import BRONZE_CONVERSIONS, ORDER_RECORDS, SHOP_TIMEZONE


def profile_columns(df: DataFrame) -> DataFrame:
    """Count rows, nulls, missing-value placeholders (NaN, blanks, ``nan``) and distinct values per column.

    A single scan unpivots the data into long format, with one value column per data type, and equal
    values are pre-aggregated before the shuffle. Spark's default plan for multiple distinct counts would
    instead replicate the whole row once per column.
    """
    dtypes = dict.fromkeys(["string", "double", *(dtype for _, dtype in df.dtypes)])
    value_cols = {dtype: f"slot_{index}" for index, dtype in enumerate(dtypes)}
    stack_args = []
    for position, (name, col_dtype) in enumerate(df.dtypes):
        stack_args += [
            str(position),
            *(
                f"`{name}`" if dtype == col_dtype else f"CAST(NULL AS {dtype})"
                for dtype in value_cols
            ),
        ]
    stacked_df = df.selectExpr(
        f"stack({len(df.columns)}, {', '.join(stack_args)}) AS (position, {', '.join(value_cols.values())})"
    )

    is_null = F.expr(
        " AND ".join(f"{value_col} IS NULL" for value_col in value_cols.values())
    )
    is_placeholder = F.isnan(value_cols["double"]) | (
        F.col(value_cols["string"]).isNotNull() & is_missing_text(value_cols["string"])
    )
    value_counts_df = (
        stacked_df.groupBy(*stacked_df.columns)
        .count()
        .withColumns({"is_null": is_null, "is_disguised": is_placeholder})
    )
    profile_df = value_counts_df.groupBy("position").agg(
        F.expr("sum(count) AS row_count"),
        F.expr("sum(count) FILTER (WHERE is_null) AS null_count"),
        F.expr("sum(count) FILTER (WHERE is_disguised) AS disguised_count"),
        F.expr("count_if(NOT is_null) AS distinct_count"),
    )
    column_names_df = df.sparkSession.sql(
        f"SELECT posexplode(array({', '.join(map(sql_text, df.columns))})) AS (position, column_name)"
    )
    return (
        column_names_df.join(profile_df, "position", "left").drop("position").fillna(0)
    )


def count_cast_losses(records_df: DataFrame) -> DataFrame:
    """Count the values in each cast field that were already ``missing``, ``converted``, or ``lost`` to a failed cast."""
    flagged_df = records_df.withColumns(
        {f"{name}_missing": _is_missing(name) for name in BRONZE_CONVERSIONS}
    )
    counts_sql = ", ".join(
        f"""struct(
              '{name}' AS column_name,
              count_if({name}_missing) AS missing,
              count({name}) AS converted,
              count(*) - count_if({name}_missing) - count({name}) AS lost)"""
        for name in BRONZE_CONVERSIONS
    )
    return type_records(flagged_df).selectExpr(f"inline(array({counts_sql}))")


def _is_missing(field: str) -> Column:
    is_string = ORDER_RECORDS.columns[field] == "string"
    return (
        is_missing_text(field)
        if is_string
        else F.expr(f"{field} IS NULL OR isnan({field})")
    )


def delivery_times_in_utc(bronze: DataFrame, zone: str = SHOP_TIMEZONE) -> DataFrame:
    """Return purchase and delivery times in UTC and the elapsed seconds, accounting for DST transitions."""
    utc_df = localize_timestamps(
        bronze,
        {
            "order_purchase_timestamp": "purchase_utc",
            "order_delivered_customer_date": "delivered_utc",
        },
        zone,
    )
    elapsed = seconds_between("purchase_utc", "delivered_utc").alias("elapsed_seconds")
    return utc_df.select(
        "order_id", "order_purchase_timestamp", "purchase_utc", "delivered_utc", elapsed
    )
