"""Compact a bronze table that holds multiple loads and join it to the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import exact, sum_amounts
from starmart.operators.columns import exclude_status
from starmart.operators.joins import as_of_join
from starmart.operators.keys import lookup_surrogate_keys
from starmart.operators.rows import (
    get_max_per_key,
    deduplicate_latest_load,
    filter_latest_load,
)
from starmart.operators.star import StarSchema
from starmart.runtime import materialize_if_large
from starmart.sources.store import Store
from starmart.tables import (
    BRONZE_ORDERS,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIMENSIONS,
    FACT_ORDERS,
    INGESTION_TIMESTAMP,
)


def compact_bronze(bronze: Store) -> DataFrame:
    """Overwrite bronze with each order's latest load, dropping exact duplicates, and return the written table."""
    rows = bronze.read(BRONZE_ORDERS.name).selectExpr(*BRONZE_ORDERS.columns)
    return bronze.replace(BRONZE_ORDERS.name, deduplicate_latest_load(rows, "order_id"))


def resolve_keys(bronze: DataFrame, star: StarSchema) -> DataFrame:
    """Return the natural and surrogate keys of each loadable bronze row. Unmatched lookups yield null."""
    natural_keys = exclude_status(bronze).selectExpr(
        "order_id", "customer_id", "product_id"
    )
    resolved = lookup_surrogate_keys(
        natural_keys, {spec: star.members(spec) for spec in DIMENSIONS}
    )
    return resolved.selectExpr(*natural_keys.columns, *FACT_ORDERS.foreign_keys)


def count_unmatched_keys(resolved: DataFrame) -> dict[str, int]:
    """Count the rows from ``resolve_keys`` with no matching member, per dimension."""
    counts = (
        f"count_if({spec.surrogate_key} IS NULL) AS {spec.name}" for spec in DIMENSIONS
    )
    return resolved.selectExpr(*counts).first().asDict()


def build_order_items_fact(bronze: DataFrame, star: StarSchema) -> DataFrame:
    """Build a fact table at order and product grain from each order's latest load. Each bronze row is one unit."""
    columns = (
        "order_id",
        "product_id",
        "order_status",
        "order_purchase_timestamp",
        "price",
        "freight_value",
        INGESTION_TIMESTAMP,
    )
    latest = filter_latest_load(
        bronze.where("order_id IS NOT NULL").selectExpr(*columns), "order_id"
    )
    items = (
        exclude_status(latest)
        .where("product_id IS NOT NULL")
        .groupBy("order_id", "product_id")
        .agg(
            F.expr("count(*) AS quantity"),
            sum_amounts(exact("price")).alias("price_total"),
            sum_amounts(exact("freight_value")).alias("freight_total"),
            F.expr("min(order_purchase_timestamp) AS purchased_at"),
        )
    )
    items_with_keys = lookup_surrogate_keys(
        materialize_if_large(items), {DIM_PRODUCT: star.members(DIM_PRODUCT)}
    )
    return items_with_keys.selectExpr(
        "order_id",
        "product_id",
        "product_sk",
        "quantity",
        "price_total",
        "freight_total",
        "purchased_at",
    )


def join_addresses_as_of_purchase(bronze: DataFrame, staged: DataFrame) -> DataFrame:
    """Join each loadable bronze row to the customer's latest staged address as of the purchase time."""
    orders = exclude_status(bronze).selectExpr(
        "order_id", "customer_id", "order_purchase_timestamp"
    )
    addresses = get_max_per_key(
        staged, ["customer_id", INGESTION_TIMESTAMP], DIM_CUSTOMER.attributes
    ).selectExpr(
        "customer_id", *DIM_CUSTOMER.attributes, f"{INGESTION_TIMESTAMP} AS staged_at"
    )
    return as_of_join(
        orders,
        materialize_if_large(addresses),
        "customer_id",
        "order_purchase_timestamp",
        "staged_at",
    )
