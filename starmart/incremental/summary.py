"""Materialized summary of orders and revenue by month and status, refreshed incrementally by month partition.

A companion entries table records each order's contribution and ingestion timestamp. A refresh uses it to
retract a re-ingested order from its previous month, so only new bronze rows are needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import sum_amounts
from starmart.functions.times import year_month
from starmart.operators.columns import exclude_status, to_decimal
from starmart.operators.joins import lookup_join
from starmart.operators.rows import filter_latest_load
from starmart.runtime import materialize, materialize_if_large
from starmart.sources.store import Store, WrittenTables
from starmart.tables import (
    PURCHASE_MONTH,
    PURCHASE_TIMESTAMP,
    INGESTION_TIMESTAMP,
    TIMESTAMP_TYPE,
    DECIMAL_TOTAL_TYPE,
)

MONTHLY_SUMMARY = "monthly_summary"
MONTHLY_ENTRIES = "monthly_entries"


def build_summary(fact: DataFrame, mart: Store) -> None:
    """Build the summary from the fact table, partitioned by purchase month.

    Entries get a null ingestion timestamp, so any bronze load supersedes them.
    """
    mart.publish(
        _write_month_partitions(
            _to_summary_entries(
                fact.withColumn(INGESTION_TIMESTAMP, F.lit(None).cast(TIMESTAMP_TYPE))
            ),
            mart,
        )
    )


def refresh_summary(bronze: DataFrame, mart: Store) -> None:
    """Apply complete bronze loads to the summary, rewriting only the affected month partitions.

    The refresh is idempotent and accepts loads in any order. An order's latest load supersedes its fact row
    and its earlier loads, which may belong to other months.
    """
    tables = mart.release().tables
    valid_orders = to_decimal(bronze, ["price"]).where(
        "order_id IS NOT NULL AND order_status IS NOT NULL"
    )
    grouped = _to_summary_entries(valid_orders).groupBy(
        "order_id", PURCHASE_MONTH, "order_status", INGESTION_TIMESTAMP
    )
    order_totals = grouped.agg(sum_amounts("price").alias("price"))
    incoming = materialize(
        filter_latest_load(materialize_if_large(order_totals), "order_id")
    )
    load_times = materialize(
        incoming.select(
            "order_id", F.col(INGESTION_TIMESTAMP).alias("arrived_at")
        ).distinct()
    )

    existing = materialize(
        lookup_join(
            tables[MONTHLY_ENTRIES].read(mart.spark), load_times, ["order_id"], "inner"
        )
    )
    is_newer = F.expr(f"coalesce({INGESTION_TIMESTAMP} > arrived_at, false)")
    to_delete = existing.where(~is_newer)
    to_insert = lookup_join(
        incoming,
        existing.where(is_newer).select("order_id").distinct(),
        ["order_id"],
        "left_anti",
    )
    # Safe to collect: there is at most one row per calendar month.
    affected_months = (
        to_delete.select(PURCHASE_MONTH)
        .union(to_insert.select(PURCHASE_MONTH))
        .distinct()
    )
    months = [month for (month,) in affected_months.collect()]

    affected_partitions, _ = tables[MONTHLY_ENTRIES].separate(months)
    retained = lookup_join(
        affected_partitions.read(mart.spark),
        to_delete.select("order_id").distinct(),
        ["order_id"],
        "left_anti",
    )
    written = _write_month_partitions(retained.unionByName(to_insert), mart)
    mart.publish(
        {
            name: tables[name].separate(months)[1].extended(table)
            for name, table in written.items()
        }
    )


def _to_summary_entries(orders: DataFrame) -> DataFrame:
    month = year_month(PURCHASE_TIMESTAMP).alias(PURCHASE_MONTH)
    return orders.select(
        "order_id",
        month,
        "order_status",
        INGESTION_TIMESTAMP,
        F.col("price").cast(DECIMAL_TOTAL_TYPE),
    )


def _write_month_partitions(entries: DataFrame, mart: Store) -> WrittenTables:
    entries_table = mart.write_parts(MONTHLY_ENTRIES, entries, PURCHASE_MONTH)
    summary = (
        exclude_status(entries_table.read(mart.spark))
        .groupBy(PURCHASE_MONTH, "order_status")
        .agg(
            F.expr("count(DISTINCT order_id) AS order_count"),
            sum_amounts("price").alias("revenue"),
        )
    )
    summary_table = mart.write_parts(
        MONTHLY_SUMMARY,
        summary.repartition(PURCHASE_MONTH),
        PURCHASE_MONTH,
        cluster=False,
    )
    return {MONTHLY_ENTRIES: entries_table, MONTHLY_SUMMARY: summary_table}
