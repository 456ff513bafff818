"""Full-reload jobs, exposed as named queries over a data directory.

Each job writes to ``output`` (by default, a new path in the shared directory) and returns the written data.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.columns import exclude_status
from starmart.operators.constraints import ConstraintViolation, compute_key_statistics
from starmart.operators.days import build_date_dimension
from starmart.operators.keys import sorted_surrogate_keys
from starmart.operators.star import StarSchema, query_star_schema
from starmart.plans.gold import (
    VIOLATIONS,
    load_dimension,
    load_gold,
    load_gold_strict,
    preview_quarantine_report,
)
from starmart.plans.silver import (
    load_silver,
    orders_without_score,
    reviews_with_score,
    silver_table,
    build_silver_tables,
)
from starmart.plans.warehouse import Reload, Warehouse
from starmart.runtime import materialize
from starmart.sources.exports import (
    export_path,
    read_missing_exports,
    read_export,
    read_exports,
    seed_store,
)
from starmart.sources.paged_api import scan_paged_api
from starmart.sources.store import Store
from starmart.tables import (
    API_RESPONSES,
    BRONZE_ORDERS,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_REVIEW,
    DIMENSIONS,
    FACT_ORDERS,
    FIXED_RUN_TIME,
    GOLD_TABLES,
    ORDER_RECORDS,
    SILVER_CUSTOMERS,
    SILVER_ORDERS,
    SILVER_PRODUCTS,
    SILVER_REVIEWS,
    SILVER_SOURCE,
    SILVER_TABLES,
    INGESTION_TIMESTAMP,
    TableSpec,
)

log = logging.getLogger(__name__)


def api_page_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Scan all recorded API pulls in parallel and write the pages before each pull's cutoff."""
    accepted_df = scan_paged_api(spark, export_path(data_dir, API_RESPONSES)).accepted(
        on_error="stop"
    )
    written_df = Store(spark, output).replace(API_RESPONSES.name, accepted_df)
    return written_df.selectExpr("pull_id", "page", "attempt", "record_count", "body")


def silver_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the four silver tables and return key uniqueness statistics for each."""
    return compute_key_statistics(
        _load_and_read_silver(Warehouse(spark, output), data_dir)
    )


def silver_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the silver customers table with each customer's distinct order addresses."""
    return _replace_silver_table(Warehouse(spark, output), data_dir, SILVER_CUSTOMERS)


def silver_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the silver products table with each product's distinct attribute combinations."""
    return _replace_silver_table(Warehouse(spark, output), data_dir, SILVER_PRODUCTS)


def silver_reviews(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the silver reviews table, filling in missing titles and messages."""
    return _replace_silver_table(Warehouse(spark, output), data_dir, SILVER_REVIEWS)


def silver_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the silver orders table with bronze rows whose status is neither null nor unavailable."""
    return _replace_silver_table(Warehouse(spark, output), data_dir, SILVER_ORDERS)


def scored_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews that have a score, and log how many orders this filter leaves without a review."""
    bronze = read_export(spark, data_dir, BRONZE_ORDERS)
    log.warning(
        "%d orders are left without any review row",
        orders_without_score(bronze).count(),
    )
    return reviews_with_score(bronze)


def gold_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = FIXED_RUN_TIME,
) -> DataFrame:
    """Reload silver and gold, and return the published fact table with its dimensions' natural keys."""
    warehouse = Warehouse(spark, output)
    load_gold(_load_and_read_silver(warehouse, data_dir), warehouse.gold, run_time)
    return _fact_with_natural_keys(
        StarSchema.from_store(warehouse.gold),
        *FACT_ORDERS.attributes,
        INGESTION_TIMESTAMP,
    )


def gold_load_latest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = FIXED_RUN_TIME,
) -> DataFrame:
    """Like ``gold_load``, but use each key's latest state so customer or product changes do not drop orders."""
    warehouse = Warehouse(spark, output)
    load_gold(
        _load_and_read_silver(warehouse, data_dir, latest_only=True),
        warehouse.gold,
        run_time,
    )
    return _fact_with_natural_keys(
        StarSchema.from_store(warehouse.gold),
        *FACT_ORDERS.attributes,
        INGESTION_TIMESTAMP,
    )


def gold_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows a reload would quarantine, by gold table and reason, without loading anything."""
    return preview_quarantine_report(
        build_silver_tables(read_export(spark, data_dir, BRONZE_ORDERS))
    )


def gold_load_strict(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = FIXED_RUN_TIME,
) -> DataFrame:
    """Reload the star schema only if silver satisfies all constraints, and return any violations."""
    warehouse = Warehouse(spark, output)
    try:
        load_gold_strict(
            _load_and_read_silver(warehouse, data_dir), warehouse.gold, run_time
        )
    except ConstraintViolation as exc:
        log.error("The load was refused and gold is unchanged: %s", exc)
        return exc.violations
    return warehouse.gold.read(VIOLATIONS)


def gold_dim_customer(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = FIXED_RUN_TIME,
) -> DataFrame:
    """Reload only the customer dimension. Customers with multiple addresses are quarantined."""
    return _replace_dimension(
        Warehouse(spark, output), data_dir, DIM_CUSTOMER, run_time
    )


def gold_dim_product(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = FIXED_RUN_TIME,
) -> DataFrame:
    """Reload only the product dimension. Products with conflicting attributes are quarantined."""
    return _replace_dimension(Warehouse(spark, output), data_dir, DIM_PRODUCT, run_time)


def gold_dim_review(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = FIXED_RUN_TIME,
) -> DataFrame:
    """Reload only the review dimension. Orders with conflicting reviews are quarantined."""
    return _replace_dimension(Warehouse(spark, output), data_dir, DIM_REVIEW, run_time)


def dim_date(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the date dimension to cover every date in the fact table."""
    dates_df = build_date_dimension(read_export(spark, data_dir, FACT_ORDERS))
    return Warehouse(spark, output).gold.replace(DIM_DATE.name, dates_df)


def surrogate_keys_repeatable(
    spark: SparkSession, data_dir: str, start: int = 1
) -> DataFrame:
    """Assign surrogate keys to bronze order IDs in sort order, so keys are deterministic across runs and clusters."""
    ids_df = (
        read_export(spark, data_dir, BRONZE_ORDERS)
        .where("order_id IS NOT NULL")
        .selectExpr("order_id")
        .distinct()
    )
    return sorted_surrogate_keys(ids_df, ["order_id"], "order_sk", start)


def warehouse_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = FIXED_RUN_TIME,
) -> DataFrame:
    """Load bronze, silver and gold from API responses, and return loaded and quarantined row counts per table."""
    warehouse = Warehouse(spark, output)
    Reload(warehouse, run_time).from_api(
        lambda: read_export(spark, data_dir, API_RESPONSES)
    )
    return warehouse.inventory()


def warehouse_restart(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = FIXED_RUN_TIME,
) -> DataFrame:
    """Stop and resume a reload of the exported star schema, and return the published control totals after each phase."""
    warehouse = Warehouse(spark, output)
    seed_store(warehouse.gold, data_dir, *GOLD_TABLES)
    bronze = read_export(spark, data_dir, BRONZE_ORDERS)

    initial_run = Reload(warehouse, run_time)
    initial_run.from_bronze(bronze, stop_before_fact=True)
    stopped_totals_df = materialize(
        warehouse.control_totals().selectExpr("'stopped' AS phase", "*")
    )

    Reload(warehouse, run_time, initial_run.run_id).from_bronze(bronze)
    return stopped_totals_df.unionByName(
        warehouse.control_totals().selectExpr("'restarted' AS phase", "*")
    )


def _load_and_read_silver(
    warehouse: Warehouse, data_dir: str, latest_only: bool = False
) -> dict[TableSpec, DataFrame]:
    load_silver(
        read_export(warehouse.spark, data_dir, BRONZE_ORDERS),
        warehouse.silver,
        latest_only,
    )
    return warehouse.silver.read_together(SILVER_TABLES)


def _replace_silver_table(
    warehouse: Warehouse, data_dir: str, spec: TableSpec
) -> DataFrame:
    bronze = read_export(warehouse.spark, data_dir, BRONZE_ORDERS)
    return warehouse.silver.replace(spec.name, silver_table(bronze, spec))


def _replace_dimension(
    warehouse: Warehouse, data_dir: str, spec: TableSpec, run_time: datetime
) -> DataFrame:
    entity_df = _replace_silver_table(warehouse, data_dir, SILVER_SOURCE[spec])
    return load_dimension(entity_df, spec, warehouse.gold, run_time)


def _fact_with_natural_keys(star: StarSchema, *columns: str) -> DataFrame:
    natural_keys = [spec.natural_key for spec in DIMENSIONS]
    orders_df = star.attach(star.orders, *natural_keys)
    return orders_df.selectExpr(
        *FACT_ORDERS.keys, *FACT_ORDERS.foreign_keys, *natural_keys, *columns
    )
