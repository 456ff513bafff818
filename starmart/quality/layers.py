"""Key conflict and reconciliation audits between bronze and the star schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import exact, sum_amounts
from starmart.functions.times import year_month
from starmart.operators.constraints import with_table_name, find_duplicate_keys
from starmart.operators.joins import lookup_join_all
from starmart.plans.silver import silver_table
from starmart.runtime import materialize_if_large, union_all
from starmart.tables import (
    SILVER_CUSTOMERS,
    SILVER_ORDERS,
    SILVER_PRODUCTS,
    UNAVAILABLE,
    TableSpec,
)


def key_conflicts(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Return the row count, distinct version count and conflicting columns for each duplicate natural key."""
    return union_all(
        with_table_name(spec.name, _find_key_conflicts(df, spec.natural_key))
        for spec, df in tables.items()
    )


def _find_key_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Find conflicting columns per key (min != max, or partially null) without collecting their values."""
    conflicts_sql = ", ".join(
        f"IF(min({name}) != max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
        for name in sorted(set(df.columns) - {key})
    )
    versions_df = df.where(f"{key} IS NOT NULL").groupBy(*df.columns).count()
    key_stats_df = versions_df.groupBy(F.col(key).alias("key_value")).agg(
        F.expr("sum(count) AS row_count"),
        F.expr("count(*) AS versions"),
        F.expr(f"concat_ws(',', {conflicts_sql}) AS differing_columns"),
    )
    return key_stats_df.where("row_count > 1")


def reconcile_bronze_to_fact(bronze: DataFrame) -> DataFrame:
    """Aggregate bronze row counts and amounts by purchase month and outcome (``loaded`` or the exclusion reason)."""
    duplicate_lookups = {}
    for spec in (SILVER_ORDERS, SILVER_CUSTOMERS, SILVER_PRODUCTS):
        key = spec.natural_key
        duplicate_keys_df = materialize_if_large(
            find_duplicate_keys(silver_table(bronze, spec), key)
        )
        duplicate_lookups[key] = duplicate_keys_df.selectExpr(
            key, f"true AS {key}_repeats"
        )
    outcome = F.expr(f"""
        CASE
          WHEN order_status IS NULL THEN 'null_status'
          WHEN order_status = '{UNAVAILABLE}' THEN 'unavailable'
          WHEN order_id IS NULL THEN 'null_order_id'
          WHEN order_id_repeats THEN 'repeated_order_id'
          WHEN customer_id IS NULL OR customer_id_repeats THEN 'no_customer'
          WHEN product_id IS NULL OR product_id_repeats THEN 'no_product'
          ELSE 'loaded'
        END AS outcome""")
    return (
        lookup_join_all(bronze, duplicate_lookups)
        .groupBy(
            year_month("order_purchase_timestamp").alias("purchase_month"), outcome
        )
        .agg(
            F.expr("count(*) AS row_count"),
            sum_amounts(exact("price")).alias("price_total"),
            sum_amounts(exact("freight_value")).alias("freight_total"),
        )
    )
