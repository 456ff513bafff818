"""Data quality audits for the orders fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.functions.times import seconds_between
from starmart.operators.constraints import find_missing_keys
from starmart.operators.joins import lookup_join_all
from starmart.operators.star import StarSchema
from starmart.runtime import materialize_if_large
from starmart.tables import DIMENSIONS, FACT_ORDERS

_LIFECYCLE_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
)


def find_orphaned_orders(star: StarSchema) -> DataFrame:
    """Return one row per order and foreign key that has no matching dimension row.

    Missing keys are computed first, using only the key columns. There are usually few enough to
    broadcast, which avoids shuffling the fact rows.
    """
    missing_lookups = {}
    for spec in DIMENSIONS:
        key = spec.surrogate_key
        missing_keys_df = materialize_if_large(
            find_missing_keys(star.orders, star.table(spec), key)
        )
        missing_lookups[key] = missing_keys_df.selectExpr(key, f"{key} AS lost_{key}")
    checks_sql = ", ".join(
        f"struct('{key}' AS column_name, lost_{key} AS missing_key)"
        for key in missing_lookups
    )
    checked_df = lookup_join_all(star.orders, missing_lookups).selectExpr(
        *FACT_ORDERS.keys, f"inline(array({checks_sql}))"
    )
    return checked_df.where("missing_key IS NOT NULL")


def find_out_of_order_stages(orders_df: DataFrame) -> DataFrame:
    """Return lifecycle stages dated before the nearest preceding stage with a non-null timestamp."""
    stage_exprs = []
    for index, stage in enumerate(_LIFECYCLE_COLUMNS[1:], start=1):
        prior_stages = _LIFECYCLE_COLUMNS[index - 1 :: -1]
        when_clauses = " ".join(
            f"WHEN {name} IS NOT NULL THEN '{name}'" for name in prior_stages
        )
        stage_exprs.append(
            f"""struct(
            '{stage}' AS stage, {stage} AS reached,
            CASE {when_clauses} END AS previous_stage, coalesce({", ".join(prior_stages)}) AS previous)"""
        )
    out_of_order_df = orders_df.selectExpr(
        "order_id", f"inline(array({', '.join(stage_exprs)}))"
    ).where("reached < previous")
    seconds_early = seconds_between("reached", "previous").alias("seconds_early")
    return out_of_order_df.select("order_id", "stage", "previous_stage", seconds_early)
