"""Erase customers whose retention period has expired, along with their orders and reviews."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.times import timestamp_ntz_literal
from starmart.operators.constraints import (
    check_foreign_key,
    raise_on_violations,
    with_table_name,
)
from starmart.operators.joins import lookup_join
from starmart.operators.rows import count_rows_by_table
from starmart.plans.gold import Tables
from starmart.plans.publishing import read_written_tables
from starmart.runtime import materialize, union_all
from starmart.sources.store import Store
from starmart.tables import (
    BRONZE_ORDERS,
    CUSTOMER_STAGING,
    DIM_CUSTOMER,
    DIM_REVIEW,
    FACT_ORDERS,
    PURCHASE_TIMESTAMP,
)

log = logging.getLogger(__name__)

# Tables containing PII, each mapped to the key column that identifies the rows to erase.
PII_TABLES = {
    BRONZE_ORDERS: "customer_id",
    CUSTOMER_STAGING: "customer_id",
    DIM_CUSTOMER: "customer_id",
    FACT_ORDERS: "customer_sk",
    DIM_REVIEW: "review_sk",
}


class IncompleteErasureError(Exception):
    """Raised when erased rows are no longer visible to readers but remain in ``folders`` from earlier runs."""

    def __init__(self, folders: list[str]):
        super().__init__(
            f"Remove these folders and run the erasure again: {', '.join(folders)}"
        )
        self.folders = folders


def erase_customers(
    store: Store, cutoff: datetime, pending_tables: Tables
) -> dict[str, int]:
    """Erase customers whose latest purchase is before ``cutoff`` and return the deleted row count per table.

    Customers with no purchase timestamp are retained, as are reviews referenced by a remaining order.
    ``pending_tables`` are not yet in the store and are filtered first, so their erased rows are never written there.
    All tables are published together. Files from earlier runs are not deleted: if any superseded ones exist,
    ``IncompleteErasureError`` is raised after publishing.
    """
    tables = {
        **store.read_together(PII_TABLES.keys() - pending_tables.keys()),
        **pending_tables,
    }
    keys_to_erase = _find_keys_to_erase(tables, cutoff)

    def join_erasure_keys(how: str) -> Tables:
        return {
            spec: lookup_join(tables[spec], keys_to_erase[key], [key], how)
            for spec, key in PII_TABLES.items()
        }

    deleted_counts = dict(
        count_rows_by_table(
            {spec.name: rows for spec, rows in join_erasure_keys("left_semi").items()}
        ).collect()
    )
    changed_specs = [
        spec
        for spec in PII_TABLES
        if deleted_counts[spec.name] or spec in pending_tables
    ]
    if changed_specs:
        remaining = join_erasure_keys("left_anti")
        written = store.write_tables(
            {spec: remaining[spec].selectExpr(*spec.columns) for spec in changed_specs}
        )
        _enforce_no_new_orphans(
            tables,
            {**tables, **read_written_tables(store.spark, written, changed_specs)},
        )
        store.publish(written)
    log.warning("Rows erased: %s", deleted_counts)
    if superseded_folders := store.superseded_folders(keep=1):
        raise IncompleteErasureError(superseded_folders)
    return deleted_counts


def _find_keys_to_erase(tables: Tables, cutoff: datetime) -> dict[str, DataFrame]:
    """Return the distinct values to erase for each key column in ``PII_TABLES``."""
    fact = tables[FACT_ORDERS]
    customers = tables[DIM_CUSTOMER].select(*DIM_CUSTOMER.keys)
    max_purchase_time = F.max(PURCHASE_TIMESTAMP).alias(PURCHASE_TIMESTAMP)
    fact_purchases = (
        fact.groupBy("customer_sk")
        .agg(max_purchase_time)
        .join(customers, "customer_sk")
    )
    purchases = union_all(
        rows.select("customer_id", PURCHASE_TIMESTAMP)
        for rows in (tables[BRONZE_ORDERS], fact_purchases)
    )
    latest_purchases = (
        purchases.where("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(max_purchase_time)
    )
    expired_ids = materialize(
        latest_purchases.where(
            F.col(PURCHASE_TIMESTAMP) < timestamp_ntz_literal(cutoff)
        ).select("customer_id")
    )
    expired_keys = materialize(
        customers.join(expired_ids, "customer_id", "left_semi").select("customer_sk")
    )

    orders = lookup_join(
        fact.select("customer_sk", "review_sk"),
        expired_keys.withColumn("erased", F.lit(True)),
        ["customer_sk"],
    )
    expired_reviews = (
        orders.groupBy("review_sk")
        .agg(F.expr("count_if(erased IS NULL) AS staying"))
        .where("staying = 0")
    )
    return {
        "customer_id": expired_ids,
        "customer_sk": expired_keys,
        "review_sk": materialize(expired_reviews.select("review_sk")),
    }


def _enforce_no_new_orphans(before: Tables, after: Tables) -> None:
    """Raise if the erasure orphaned a foreign key of a remaining order. Pre-existing orphans are allowed."""
    checks = []
    for spec in (DIM_CUSTOMER, DIM_REVIEW):
        key = spec.surrogate_key
        previously_matched = lookup_join(
            after[FACT_ORDERS].select(key), before[spec].select(key), [key], "left_semi"
        )
        checks.append(check_foreign_key(previously_matched, after[spec], key))
    raise_on_violations(with_table_name(FACT_ORDERS.name, *checks))
