"""Data quality audits, exposed as named queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.constraints import find_violations
from starmart.operators.rows import count_rows_by_table
from starmart.operators.star import StarSchema
from starmart.plans.silver import build_silver_tables
from starmart.plans.warehouse import Reload, Warehouse
from starmart.quality import api, columns, layers, loads, orders
from starmart.sources.exports import read_export, read_exports
from starmart.sources.store import Store
from starmart.tables import (
    API_RESPONSES,
    BRONZE_ORDERS,
    FACT_ORDERS,
    FIXED_RUN_TIME,
    GOLD_TABLES,
    ORDER_RECORDS,
    SHOP_TIMEZONE,
)


def api_pull_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each API pull completed and, if not, where and why it stopped."""
    return api.audit_pulls(read_export(spark, data_dir, API_RESPONSES))


def api_retry_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page ranges to retry for incomplete API pulls."""
    return api.build_retry_plan(read_export(spark, data_dir, API_RESPONSES))


def api_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fields returned by the API with the declared schema."""
    return api.detect_schema_drift(read_export(spark, data_dir, API_RESPONSES))


def bronze_cast_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values per field that would become null when cast to their bronze types."""
    return columns.count_cast_losses(read_export(spark, data_dir, ORDER_RECORDS))


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each bronze column for nulls, missing-value placeholders and exact cardinality."""
    return columns.profile_columns(read_export(spark, data_dir, BRONZE_ORDERS))


def bronze_preview(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Preview the most recently ingested bronze rows without truncating values."""
    return loads.get_latest_rows(read_export(spark, data_dir, BRONZE_ORDERS), count)


def bronze_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily bronze ingestion volume, flagging days with no data or unusually low or high volume."""
    return loads.monitor_load_volumes(read_export(spark, data_dir, BRONZE_ORDERS))


def localize_timestamps(
    spark: SparkSession, data_dir: str, zone: str = SHOP_TIMEZONE
) -> DataFrame:
    """Return bronze purchase and delivery times in UTC, with the elapsed time between them."""
    return columns.delivery_times_in_utc(
        read_export(spark, data_dir, BRONZE_ORDERS), zone
    )


def silver_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys and their conflicting columns in the four silver tables."""
    return layers.key_conflicts(
        build_silver_tables(read_export(spark, data_dir, BRONZE_ORDERS))
    )


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in bronze and in the four silver tables derived from it, without writing them."""
    bronze = read_export(spark, data_dir, BRONZE_ORDERS)
    silver = {
        f"silver.{spec.name}": df for spec, df in build_silver_tables(bronze).items()
    }
    return count_rows_by_table({f"bronze.{BRONZE_ORDERS.name}": bronze, **silver})


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze row counts and amounts by their outcome in a full reload."""
    return layers.reconcile_bronze_to_fact(read_export(spark, data_dir, BRONZE_ORDERS))


def check_foreign_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return a report of fact rows whose foreign keys have no matching dimension row."""
    return Store(spark, output).replace(
        "dangling_orders", orders.find_orphaned_orders(StarSchema.open(spark, data_dir))
    )


def check_star_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all not-null, unique and foreign key violations in the exported star schema, by key value."""
    return find_violations(read_exports(spark, data_dir, GOLD_TABLES))


def star_reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a full reload and count the rows it would add, remove, change or rekey in the current star schema."""
    scratch_warehouse = Warehouse(spark)
    Reload(scratch_warehouse, FIXED_RUN_TIME).from_bronze(
        read_export(spark, data_dir, BRONZE_ORDERS)
    )
    return loads.diff_star_schemas(
        StarSchema.open(spark, data_dir), StarSchema.from_store(scratch_warehouse.gold)
    )


def order_timeline_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with out-of-order lifecycle timestamps and the size of each discrepancy."""
    return orders.find_out_of_order_stages(read_export(spark, data_dir, FACT_ORDERS))
