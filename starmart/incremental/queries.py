"""Incremental jobs exposed as named queries over a data directory.

Merges run against the warehouse under ``output``, which defaults to a new warehouse in the shared directory.
Missing tables are first seeded from the data directory, which is never modified.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starmart.incremental import arrivals, dimensions
from starmart.incremental.erasure import PII_TABLES, erase_customers
from starmart.incremental.fact import merge_orders
from starmart.incremental.summary import (
    MONTHLY_ENTRIES,
    MONTHLY_SUMMARY,
    build_summary,
    refresh_summary,
)
from starmart.operators.constraints import with_table_name
from starmart.operators.star import StarSchema
from starmart.plans.warehouse import Warehouse
from starmart.runtime import materialize, union_all
from starmart.sources.exports import (
    EXPORT_NAMES,
    read_missing_exports,
    read_export,
    seed_store,
)
from starmart.sources.store import Store
from starmart.tables import (
    BRONZE_ORDERS,
    CUSTOMER_STAGING,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_REVIEW,
    FACT_ORDERS,
    FIXED_RUN_TIME,
    GOLD_TABLES,
    INGESTION_TIMESTAMP,
    TableSpec,
)

log = logging.getLogger(__name__)

RETENTION_START = datetime(2018, 1, 1)


def customer_scd1_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert staged addresses into the customer dimension and return it with each row's merge action."""
    gold = _seed_gold_store(spark, data_dir, output, DIM_CUSTOMER)
    dimensions.merge_customers(read_export(spark, data_dir, CUSTOMER_STAGING), gold)
    return dimensions.with_last_action(gold, DIM_CUSTOMER)


def customer_scd2_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild every customer's address history from the staged rows, one version per change."""
    history = dimensions.build_address_history(
        read_export(spark, data_dir, CUSTOMER_STAGING)
    )
    return Warehouse(spark, output).gold.replace(dimensions.CUSTOMER_HISTORY, history)


def product_scd2_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge product changes from bronze into the SCD Type 2 product dimension."""
    gold = _seed_gold_store(spark, data_dir, output, DIM_PRODUCT)
    dimensions.merge_product_versions(read_export(spark, data_dir, BRONZE_ORDERS), gold)
    return gold.read(dimensions.PRODUCT_HISTORY)


def product_append_new(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = FIXED_RUN_TIME,
) -> DataFrame:
    """Append new products from bronze to the product dimension and return the full dimension."""
    gold = _seed_gold_store(spark, data_dir, output, DIM_PRODUCT)
    dimensions.append_products(
        read_export(spark, data_dir, BRONZE_ORDERS), gold, run_time
    )
    return gold.read(DIM_PRODUCT.name)


def review_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert bronze reviews into the review dimension and return it with each row's merge action."""
    gold = _seed_gold_store(spark, data_dir, output, DIM_REVIEW)
    dimensions.merge_reviews(read_export(spark, data_dir, BRONZE_ORDERS), gold)
    return dimensions.with_last_action(gold, DIM_REVIEW).drop(INGESTION_TIMESTAMP)


def fact_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = FIXED_RUN_TIME,
) -> DataFrame:
    """Merge bronze into the existing star schema and return fact rows with dimension IDs and merge actions."""
    gold = _seed_gold_store(spark, data_dir, output, *GOLD_TABLES)
    first_key = merge_orders(
        read_export(spark, data_dir, BRONZE_ORDERS), gold, run_time
    )
    orders = dimensions.with_last_action(
        gold,
        FACT_ORDERS,
        "customer_id",
        "product_id",
        otherwise="untouched",
        inserted_from=first_key,
    )
    return orders.selectExpr(
        *FACT_ORDERS.keys,
        "customer_id",
        "product_id",
        *FACT_ORDERS.attributes,
        "action",
    )


def star_repair_dangling(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = FIXED_RUN_TIME,
) -> DataFrame:
    """Insert a placeholder dimension member for each orphaned fact key and return the inserted members."""
    return dimensions.add_placeholder_members(
        _seed_gold_store(spark, data_dir, output, *GOLD_TABLES), run_time
    )


def monthly_summary_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the summary by month and status from bronze, first building it from the fact table if missing."""
    mart = Store(spark, output)
    if MONTHLY_ENTRIES not in mart.release().tables:
        build_summary(read_export(spark, data_dir, FACT_ORDERS), mart)
    refresh_summary(read_export(spark, data_dir, BRONZE_ORDERS), mart)
    return mart.read(MONTHLY_SUMMARY)


def customer_erasure(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = RETENTION_START,
) -> DataFrame:
    """Erase customers whose last purchase predates ``cutoff``; return remaining row counts by table and natural key."""
    store = Store(spark, output)
    erase_customers(store, cutoff, read_missing_exports(store, data_dir, PII_TABLES))
    columns = ("table_name", "key_value", "row_count")
    counts = (
        with_table_name(
            EXPORT_NAMES[spec], df.groupBy(spec.natural_key or "customer_id").count()
        ).toDF(*columns)
        for spec, df in store.read_together(PII_TABLES).items()
    )
    return union_all(counts)


def bronze_compact_latest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact bronze to the latest load of each order."""
    return arrivals.compact_bronze(
        seed_store(Warehouse(spark, output).bronze, data_dir, BRONZE_ORDERS)
    )


def fact_order_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the item-grain fact table, which supports multi-item orders, unlike the order fact table."""
    items = arrivals.build_order_items_fact(
        read_export(spark, data_dir, BRONZE_ORDERS), StarSchema.open(spark, data_dir)
    )
    return Warehouse(spark, output).gold.replace("fact_order_items", items)


def lookup_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve bronze IDs to existing dimension keys and log the unmatched row count per dimension."""
    bronze = read_export(spark, data_dir, BRONZE_ORDERS)
    star = StarSchema.open(spark, data_dir)
    resolved = materialize(arrivals.resolve_keys(bronze, star))
    log.warning(
        "Rows without a dimension member: %s", arrivals.count_unmatched_keys(resolved)
    )
    return resolved


def orders_address_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to the customer's address as of the purchase time."""
    bronze = read_export(spark, data_dir, BRONZE_ORDERS)
    staged = read_export(spark, data_dir, CUSTOMER_STAGING)
    return arrivals.join_addresses_as_of_purchase(bronze, staged)


def _seed_gold_store(
    spark: SparkSession, data_dir: str, output: str | None, *specs: TableSpec
) -> Store:
    return seed_store(Warehouse(spark, output).gold, data_dir, *specs)
