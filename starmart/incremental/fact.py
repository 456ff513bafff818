"""Merge bronze into the existing fact table, inserting, replacing or deleting each order based on its latest load."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.incremental.dimensions import (
    get_changes_table_name,
    get_latest_members,
    extract_dimension_members,
    write_append,
)
from starmart.operators.columns import with_purchase_calendar
from starmart.operators.constraints import (
    check_foreign_key,
    raise_on_violations,
    with_table_name,
)
from starmart.operators.joins import lookup_join, prefilter_by_join_keys, shuffle_join
from starmart.operators.keys import lookup_surrogate_keys, surrogate_keys
from starmart.plans.dates import write_dates
from starmart.plans.gold import Tables, conform_to_gold
from starmart.plans.publishing import (
    validate_merge,
    get_quarantine_table_name,
    select_quarantined_rows,
    read_written_tables,
    get_merge_target,
)
from starmart.runtime import (
    run_concurrently,
    is_small,
    materialize,
    materialize_if_large,
)
from starmart.sources.store import Store, get_schema_ddl
from starmart.sources.stored_table import StoredTable
from starmart.tables import (
    BRONZE_ORDERS,
    DIM_DATE,
    DIM_REVIEW,
    DIMENSIONS,
    FACT_ORDERS,
    PURCHASE_MONTH,
    SILVER_ORDERS,
    INGESTION_TIMESTAMP,
    UNAVAILABLE,
    TableSpec,
)


def merge_orders(bronze: DataFrame, gold: Store, run_time: datetime) -> int:
    """Merge each order's latest load into the published star schema, and publish the four tables together.

    Unavailable orders are deleted. Orders whose latest rows conflict, or lack a customer or product, are
    quarantined and not applied. Missing dimension members are appended first. Rows keep their bronze ingestion
    timestamp, so the merge is idempotent. Returns the first surrogate key available to new orders.
    """
    spark = gold.spark
    target = get_merge_target(gold, FACT_ORDERS)
    incoming = bronze.where("order_id IS NOT NULL AND order_status IS NOT NULL")
    orders = get_latest_orders(conform_to_gold(incoming, FACT_ORDERS))
    latest = materialize(
        _join_existing_orders(
            orders, incoming, target.read(spark), gold.read(DIM_REVIEW.name)
        )
    )
    accepted = latest.where("reason IS NULL")

    append_tasks = [
        partial(_append_new_members, gold, spec, accepted, target, run_time)
        for spec in DIMENSIONS
    ]
    written = {
        spec.name: table
        for spec, table in zip(DIMENSIONS, run_concurrently(spark, append_tasks))
    }
    dimensions = read_written_tables(spark, written, DIMENSIONS)

    rejection_reasons = materialize_if_large(
        latest.where("reason IS NOT NULL").selectExpr(
            "order_id", INGESTION_TIMESTAMP, "reason"
        )
    )
    rejected = lookup_join(
        incoming.selectExpr(*SILVER_ORDERS.columns),
        rejection_reasons,
        ["order_id", INGESTION_TIMESTAMP],
        "inner",
    )
    first_key = target.greatest[FACT_ORDERS.surrogate_key] + 1
    written |= gold.write_all(
        {
            get_quarantine_table_name(FACT_ORDERS): select_quarantined_rows(
                rejected.selectExpr(*SILVER_ORDERS.columns, "reason"), FACT_ORDERS
            ),
            get_changes_table_name(FACT_ORDERS): _build_fact_changes(
                accepted, dimensions, first_key
            ),
        }
    )
    changes_table = written[get_changes_table_name(FACT_ORDERS)]
    changes = changes_table.read(spark)
    written[get_changes_table_name(FACT_ORDERS)] = replace(
        changes_table, schema=get_schema_ddl(changes.drop("new_order_sk"))
    )
    upserts = _assign_order_keys(changes)
    # Check foreign keys on upserted rows only: pre-existing violations are outside this job's scope.
    foreign_key_checks = (
        check_foreign_key(upserts, rows, spec.surrogate_key)
        for spec, rows in dimensions.items()
    )
    raise_on_violations(with_table_name(FACT_ORDERS.name, *foreign_key_checks))
    rewritten = _rewrite_month_partitions(
        gold, target, changes.where("action != 'inserted'"), upserts
    )
    written[FACT_ORDERS.name] = validate_merge(target, rewritten, FACT_ORDERS, upserts)
    if DIM_DATE.name in gold.release().tables:
        written |= write_dates(
            gold, with_purchase_calendar(upserts), gold.read(DIM_DATE.name)
        )
    gold.publish(written)
    return first_key


def get_latest_orders(rows: DataFrame) -> DataFrame:
    """Return one row per order from its latest load, with a rejection ``reason`` if it cannot be applied.

    The latest load's rows agree if and only if their minimum and maximum are equal. Both are computed in a
    single aggregation, so a skewed order is partially aggregated before the shuffle.
    """
    order_struct = f"struct({', '.join(SILVER_ORDERS.attributes)})"
    members_struct = f"struct({', '.join(name for name in BRONZE_ORDERS.columns if name not in SILVER_ORDERS.columns)})"
    min_max_by_order = rows.groupBy("order_id").agg(
        F.expr(
            f"max(struct({INGESTION_TIMESTAMP}, {order_struct} AS own, {members_struct} AS members)) AS greatest"
        ),
        F.expr(
            f"min(struct(TIMESTAMP_NTZ '1970-01-01' - {INGESTION_TIMESTAMP} AS age, {order_struct} AS own)) AS least"
        ),
    )
    reason_expr = f"""CASE
        WHEN least.own != greatest.own THEN 'conflicting_rows'
        WHEN greatest.own.order_status = '{UNAVAILABLE}' THEN NULL
        WHEN greatest.own.customer_id IS NULL THEN 'no_customer'
        WHEN greatest.own.product_id IS NULL THEN 'no_product'
    END AS reason"""
    return min_max_by_order.selectExpr(
        "order_id",
        "greatest.own.*",
        "greatest.members.*",
        f"greatest.{INGESTION_TIMESTAMP}",
        reason_expr,
    )


def _join_existing_orders(
    latest: DataFrame, incoming: DataFrame, fact: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Add the surrogate key and month of each order's existing fact row, and whether it is already ``reviewed``.

    ``latest`` is aggregated from ``incoming`` and still partitioned by order id, so only existing keys are shuffled.
    """
    existing_orders = fact.select(
        "order_id", "order_sk", F.col(PURCHASE_MONTH).alias("earlier_month")
    )
    reviewed_orders = reviews.selectExpr(
        f"{DIM_REVIEW.natural_key} AS order_id", "true AS reviewed"
    )
    for lookup in (existing_orders, reviewed_orders):
        latest = latest.join(
            prefilter_by_join_keys(lookup, incoming, ["order_id"]), "order_id", "left"
        )
    return latest


def _append_new_members(
    gold: Store,
    spec: TableSpec,
    orders: DataFrame,
    fact: StoredTable,
    run_time: datetime,
) -> StoredTable:
    if spec is DIM_REVIEW:
        new_members = extract_dimension_members(orders.where("reviewed IS NULL"), spec)
    else:
        members = get_latest_members(extract_dimension_members(orders, spec), spec)
        existing_members = prefilter_by_join_keys(
            gold.read(spec.name), members, [spec.natural_key]
        )
        new_members = materialize_if_large(
            members.join(existing_members, spec.natural_key, "left_anti")
        )
    # The fact table may hold orphaned foreign keys, which must not be reassigned to unrelated new members.
    return write_append(
        gold,
        spec,
        new_members,
        run_time,
        greatest_in_use=fact.greatest[spec.surrogate_key],
    )


def _build_fact_changes(
    orders: DataFrame, dimensions: Tables, first_key: int
) -> DataFrame:
    """Build the changed fact rows with their ``action`` and the key and month of any existing row.

    Inserted rows get a ``new_order_sk`` starting at ``first_key``. All keys are resolved from the id columns alone,
    so an order's other columns are shuffled only once, regardless of how many dimensions are large.
    """
    orders_to_merge = orders.where(
        f"order_sk IS NOT NULL OR order_status != '{UNAVAILABLE}'"
    )
    foreign_keys = lookup_surrogate_keys(
        orders_to_merge.select("order_id", "customer_id", "product_id"), dimensions
    )
    orders_with_keys = shuffle_join(
        orders_to_merge,
        foreign_keys.select("order_id", *FACT_ORDERS.foreign_keys),
        "order_id",
    )
    new_ids = orders_to_merge.where("order_sk IS NULL").select("order_id")
    new_keys = surrogate_keys(new_ids, ["order_id"], "new_order_sk", first_key)
    return shuffle_join(orders_with_keys, new_keys, "order_id", "left").selectExpr(
        *FACT_ORDERS.columns,
        "earlier_month",
        f"""CASE
             WHEN order_status = '{UNAVAILABLE}' THEN 'deleted'
             WHEN order_sk IS NULL THEN 'inserted'
             ELSE 'replaced'
           END AS action""",
        "new_order_sk",
    )


def _assign_order_keys(changes: DataFrame) -> DataFrame:
    """Return the rows to upsert. Replaced orders keep their surrogate key and inserted orders use their new one."""
    upserts = changes.where("action != 'deleted'")
    return upserts.withColumn(
        "order_sk", F.coalesce("order_sk", "new_order_sk")
    ).selectExpr(*FACT_ORDERS.columns)


def _rewrite_month_partitions(
    gold: Store, target: StoredTable, updates_and_deletes: DataFrame, upserts: DataFrame
) -> StoredTable:
    """Rewrite the purchase-month partitions with replaced or deleted rows. Other partitions are only appended to."""
    keys_to_remove = materialize_if_large(
        updates_and_deletes.select("order_sk", "earlier_month")
    )
    months = [
        row.earlier_month
        for row in keys_to_remove.select("earlier_month").distinct().collect()
    ]
    affected, unaffected = target.separate(months)
    existing_rows = affected.read(gold.spark)
    retained_rows = existing_rows.join(
        keys_to_remove, "order_sk", "left_anti"
    ).selectExpr(*FACT_ORDERS.columns)
    if is_small(keys_to_remove) and not is_small(existing_rows):
        # Rows are filtered as each partition is read, so the retained rows stay sorted without a shuffle.
        retained_table = gold.write_table(
            FACT_ORDERS, retained_rows, in_time_order=True
        )
        return unaffected.extended(retained_table).extended(
            gold.write_table(FACT_ORDERS, upserts)
        )
    return unaffected.extended(
        gold.write_table(FACT_ORDERS, retained_rows.union(upserts))
    )
