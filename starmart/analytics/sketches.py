"""Approximate aggregations using mergeable sketches of bounded size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.times import seconds_between, year_month
from starmart.operators.columns import exclude_status
from starmart.operators.star import StarSchema

# 2^15 HyperLogLog registers give a standard error of about 0.6%.
_HLL_PRECISION = 15
_QUANTILE_ACCURACY = 10_000
_MERGE_TASKS = 256


def build_customer_sketches(bronze: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of customer ids per state and purchase month."""
    purchases = exclude_status(bronze).where(
        "customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL"
    )
    # Hash the ids first because the sketch ignores empty strings.
    return purchases.groupBy(
        "customer_state", year_month("order_purchase_timestamp").alias("purchase_month")
    ).agg(F.expr(f"hll_sketch_agg(xxhash64(customer_id), {_HLL_PRECISION}) AS sketch"))


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers by state-month, state, month and overall from ``build_customer_sketches`` output."""
    state, month = "customer_state", "purchase_month"
    estimates = sketches.groupingSets(
        [[state, month], [state], [month], []], state, month
    ).agg(
        F.expr(
            "array('state_month', 'state', 'month', 'all')[CAST(grouping_id() AS int)] AS grain"
        ),
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS customers"),
    )
    return estimates.select("grain", state, month, "customers")


def estimate_delivery_quantiles(
    star: StarSchema, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of purchase-to-delivery time in seconds per state, with a rank error of at most 0.01%."""
    delivered = star.orders.where(
        "order_delivered_customer_date >= order_purchase_timestamp"
    )
    duration = seconds_between(
        "order_purchase_timestamp", "order_delivered_customer_date"
    )
    state_stats = (
        star.attach(delivered, "customer_state")
        .groupBy("customer_state")
        .agg(
            F.expr("count(*) AS order_count"),
            F.percentile_approx(
                duration, [pct / 100 for pct in percentiles], _QUANTILE_ACCURACY
            ).alias("durations"),
        )
    )
    explode_expr = f"explode(map_from_arrays(array({', '.join(map(str, percentiles))}), durations))"
    return state_stats.selectExpr(
        "*", f"{explode_expr} AS (pct, duration_seconds)"
    ).select("customer_state", "pct", "order_count", "duration_seconds")


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Find each string column's heavy hitters: values that appear in about ``min_support`` of the rows or more.

    Every value at or above ``min_support`` is reported, and none below half of it. Counts come from
    frequent-items sketches, with an error of less than ``min_support / 10`` of the total row count.
    """
    max_items_tracked = math.ceil(30 / min_support)
    cutoff = 0.75 * min_support
    stack_args = ", ".join(f"'{name}', {name}" for name in columns)
    unpivoted = df.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (column_name, value)"
    ).where("value IS NOT NULL")
    # Merge the per-partition sketches in two stages so that no single task has to merge them all.
    merged = (
        unpivoted.selectExpr("*", f"spark_partition_id() % {_MERGE_TASKS} AS merger")
        .groupBy("column_name", "merger")
        .agg(F.expr(f"approx_top_k_accumulate(value, {max_items_tracked}) AS sketch"))
        .groupBy("column_name")
        .agg(F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"))
    )
    top_k_expr = f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_support)})) AS (key_value, estimated_rows)"
    return merged.selectExpr("column_name", top_k_expr).where(
        F.col("estimated_rows") >= cutoff * df.count()
    )
