"""Named queries that run the streaming jobs on a data directory.

Each query processes the available files, stops and returns its result. Rerunning with the same ``output``
resumes from the checkpoint and processes only new files. ``output`` defaults to a new path in the shared directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.constraints import compute_key_statistics
from starmart.operators.star import StarSchema
from starmart.plans.warehouse import Warehouse
from starmart.sources.exports import seed_store, stream_export
from starmart.sources.store import Store
from starmart.streaming import alerts, customers, layers, orders
from starmart.tables import (
    API_RESPONSES,
    BRONZE_ORDERS,
    CUSTOMER_STAGING,
    DIM_CUSTOMER,
    SILVER_TABLES,
)


def stream_bronze_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append records from incoming API responses to bronze, ingesting each response exactly once."""
    bronze_store = Warehouse(spark, output).bronze
    layers.ingest_responses(
        stream_export(spark, data_dir, API_RESPONSES), bronze_store
    ).awaitTermination()
    return bronze_store.read(BRONZE_ORDERS.name)


def stream_silver_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally load the four silver tables and return key uniqueness statistics for each."""
    silver_store = Warehouse(spark, output).silver
    layers.stream_to_silver(
        stream_export(spark, data_dir, BRONZE_ORDERS), silver_store
    ).awaitTermination()
    return compute_key_statistics(silver_store.read_together(SILVER_TABLES))


def stream_customer_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert staged rows, which may arrive out of order, into a copy of the customer dimension."""
    gold_store = seed_store(Warehouse(spark, output).gold, data_dir, DIM_CUSTOMER)
    customers.stream_customer_upserts(
        stream_export(spark, data_dir, CUSTOMER_STAGING), gold_store
    ).awaitTermination()
    return gold_store.read(DIM_CUSTOMER.name)


def stream_order_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each order's first and current status as updates arrive."""
    store = Store(spark, output)
    orders.track_order_status(
        stream_export(spark, data_dir, BRONZE_ORDERS), store
    ).awaitTermination()
    return orders.get_current_order_statuses(store)


def stream_daily_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally aggregate daily sales per category, deduplicating re-sent items."""
    store = Store(spark, output)
    bronze_df = stream_export(spark, data_dir, BRONZE_ORDERS)
    orders.track_daily_sales(
        bronze_df, StarSchema.open(spark, data_dir), store
    ).awaitTermination()
    return store.read(orders.DAILY_SALES.name)


def stream_key_violations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List customers and products with conflicting incoming attributes, and when each conflict began."""
    store = Store(spark, output)
    alerts.monitor_key_conflicts(
        stream_export(spark, data_dir, BRONZE_ORDERS), store
    ).awaitTermination()
    return store.read(alerts.KEY_CONFLICTS.name)


def stream_address_change_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flag orders whose customer has a different zip code prefix within a week of the purchase."""
    store = Store(spark, output)
    bronze_df = stream_export(spark, data_dir, BRONZE_ORDERS)
    staging_df = stream_export(spark, data_dir, CUSTOMER_STAGING)
    alerts.monitor_address_changes(bronze_df, staging_df, store).awaitTermination()
    return store.read(alerts.ADDRESS_ALERTS.name)
