"""Incrementally update the customer, product and review dimensions, preserving existing surrogate keys."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from starmart.functions.times import timestamp_ntz_literal
from starmart.operators.columns import apply_column_defaults, exclude_status
from starmart.operators.constraints import (
    NULL_KEY,
    REPEATED_KEY,
    check_unique,
    raise_on_violations,
    with_table_name,
    find_missing_keys,
)
from starmart.operators.joins import lookup_join
from starmart.operators.keys import surrogate_keys
from starmart.operators.rows import get_max_per_key
from starmart.operators.scd import (
    ReplaceRule,
    detect_dimension_changes,
    build_scd1_rows,
    build_scd2_history,
    scd2_merge,
    when_different,
)
from starmart.operators.star import StarSchema
from starmart.operators.windows import with_group_aggregates
from starmart.plans.gold import conform_to_gold
from starmart.plans.publishing import (
    validate_merge,
    validate_and_publish,
    get_quarantine_table_name,
    select_quarantined_rows,
    get_merge_target,
)
from starmart.plans.silver import select_entity_columns, silver_table
from starmart.runtime import materialize, materialize_if_large, union_all
from starmart.sources.store import Store, WrittenTables
from starmart.sources.stored_table import StoredTable
from starmart.tables import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_REVIEW,
    DIMENSIONS,
    FACT_ORDERS,
    GOLD_TABLES,
    SILVER_PRODUCTS,
    SILVER_SOURCE,
    INGESTION_TIMESTAMP,
    TableSpec,
)

CUSTOMER_HISTORY = "dim_customer_history"
PRODUCT_HISTORY = "dim_product_history"

# Sort order for deduplicating an order's reviews: latest load, then latest answer, then the remaining tie-breakers.
_REVIEW_PRECEDENCE = (
    INGESTION_TIMESTAMP,
    "review_answer_timestamp",
    "review_creation_date",
    "review_score",
    "review_comment_title",
    "review_comment_message",
)


def get_changes_table_name(spec: TableSpec) -> str:
    """Return the name of the table that records the latest merge's changes to ``spec``."""
    return f"{spec.name}_changes"


def extract_dimension_members(bronze: DataFrame, spec: TableSpec) -> DataFrame:
    """Extract the dimension's columns and ingestion timestamp from each loadable bronze row with a natural key."""
    rows = select_entity_columns(
        exclude_status(bronze), SILVER_SOURCE[spec], INGESTION_TIMESTAMP
    )
    return conform_to_gold(rows, spec).where(f"{spec.natural_key} IS NOT NULL")


def get_latest_members(members: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the latest row per natural key, breaking ties by the greatest attribute values."""
    valid_members = members.where(f"{spec.natural_key} IS NOT NULL")
    return get_max_per_key(
        valid_members, [spec.natural_key], [INGESTION_TIMESTAMP, *spec.attributes]
    )


def write_upsert(
    gold: Store,
    spec: TableSpec,
    incoming: DataFrame,
    replace_rule: ReplaceRule = when_different,
) -> WrittenTables:
    """Upsert ``incoming`` (one row per member): write the changes table, then write and validate the delta."""
    spark = gold.spark
    target = get_merge_target(gold, spec)
    changes = gold.write(
        get_changes_table_name(spec),
        detect_dimension_changes(target.read(spark), incoming, spec, replace_rule),
    )
    if changes.read(spark).isEmpty():
        return {get_changes_table_name(spec): changes, spec.name: target}
    upserts = materialize(
        build_scd1_rows(
            changes.read(spark), spec, target.greatest[spec.surrogate_key] + 1
        )
    )
    merged = gold.write_delta(spec.name, target, upserts, [spec.surrogate_key])
    return {
        get_changes_table_name(spec): changes,
        spec.name: validate_merge(target, merged, spec, upserts),
    }


def write_append(
    gold: Store,
    spec: TableSpec,
    members: DataFrame,
    run_time: datetime,
    greatest_in_use: int = 0,
) -> StoredTable:
    """Append and validate new members without rewriting existing ones.

    Columns are matched by name. New surrogate keys start after the dimension's maximum key or
    ``greatest_in_use``, whichever is larger. An omitted ingestion timestamp defaults to ``run_time``.
    """
    target = get_merge_target(gold, spec)
    key = spec.surrogate_key
    members_with_keys = surrogate_keys(
        members, [spec.natural_key], key, max(target.greatest[key], greatest_in_use) + 1
    )
    appended = gold.write(
        spec.name,
        apply_column_defaults(
            members_with_keys,
            spec,
            {INGESTION_TIMESTAMP: timestamp_ntz_literal(run_time)},
        ),
    )
    return validate_merge(
        target, target.extended(appended), spec, appended.read(gold.spark)
    )


def with_last_action(
    gold: Store,
    spec: TableSpec,
    *dimension_columns: str,
    otherwise: str = "unchanged",
    inserted_from: int | None = None,
) -> DataFrame:
    """Return a published table with any ``dimension_columns`` and the latest merge's ``action`` for each row.

    If known, pass the merge's first new surrogate key as ``inserted_from`` so that only pre-existing rows are joined.
    """
    star = StarSchema.from_store(gold)
    changes = gold.read(get_changes_table_name(spec))
    table, key = star.table(spec), spec.surrogate_key
    if inserted_from is None:
        rows_with_action = table.join(
            changes.select(spec.natural_key, "action"), spec.natural_key, "left"
        )
    else:
        actions = materialize_if_large(
            changes.where("action != 'inserted'").select(key, "action")
        )
        existing_rows = table.where(f"{key} < {inserted_from}").join(
            actions, key, "left"
        )
        rows_with_action = existing_rows.unionByName(
            table.where(f"{key} >= {inserted_from}").selectExpr(
                "*", "'inserted' AS action"
            )
        )
    rows = star.attach(
        rows_with_action.select(*table.columns, "action"), *dimension_columns
    )
    return rows.select(*rows.drop("action").columns, "action").fillna(
        {"action": otherwise}
    )


def merge_customers(staged: DataFrame, gold: Store) -> None:
    """Upsert each customer's latest staged address (SCD Type 1). Rows with a null id are quarantined."""
    null_key_rows = staged.where("customer_id IS NULL").selectExpr(
        "*", f"'{NULL_KEY}' AS reason"
    )
    written = gold.write_all(
        {
            get_quarantine_table_name(DIM_CUSTOMER): select_quarantined_rows(
                null_key_rows, DIM_CUSTOMER
            )
        }
    )
    gold.publish(
        written
        | write_upsert(gold, DIM_CUSTOMER, get_latest_members(staged, DIM_CUSTOMER))
    )


def merge_reviews(bronze: DataFrame, gold: Store) -> None:
    """Upsert reviews: insert those of new orders and apply late-arriving or edited ones."""
    latest = get_max_per_key(
        extract_dimension_members(bronze, DIM_REVIEW),
        [DIM_REVIEW.natural_key],
        _REVIEW_PRECEDENCE,
    )
    gold.publish(write_upsert(gold, DIM_REVIEW, latest))


def append_products(bronze: DataFrame, gold: Store, run_time: datetime) -> None:
    """Append products missing from the dimension. New products with conflicting attributes are quarantined."""
    dimension = gold.read(DIM_PRODUCT.name)
    products = materialize_if_large(
        silver_table(bronze.where("product_id IS NOT NULL"), SILVER_PRODUCTS)
    )
    new_products = materialize(
        lookup_join(
            products, dimension.selectExpr("product_id"), ["product_id"], "left_anti"
        )
    )
    products_with_reason = with_group_aggregates(
        new_products, ["product_id"], versions="count(*)"
    ).selectExpr(
        *SILVER_PRODUCTS.columns, f"IF(versions > 1, '{REPEATED_KEY}', NULL) AS reason"
    )

    members = conform_to_gold(
        products_with_reason.where("reason IS NULL").drop("reason"), DIM_PRODUCT
    )
    written = gold.write_all(
        {
            get_quarantine_table_name(DIM_PRODUCT): select_quarantined_rows(
                products_with_reason, DIM_PRODUCT
            )
        }
    )
    gold.publish(
        written | {DIM_PRODUCT.name: write_append(gold, DIM_PRODUCT, members, run_time)}
    )


def add_placeholder_members(gold: Store, run_time: datetime) -> DataFrame:
    """Add an ``unknown:<key>`` member without attributes for each orphaned foreign key, and return those added.

    This restores referential integrity, so the star schema can be exported without changing or dropping orders.
    """
    spark = gold.spark
    published = gold.release().tables
    fact = published[FACT_ORDERS.name].read(spark)
    placeholders = {}
    for spec in DIMENSIONS:
        key = spec.surrogate_key
        missing_keys = find_missing_keys(fact, published[spec.name].read(spark), key)
        placeholder_keys = missing_keys.selectExpr(
            key, f"concat('unknown:', {key}) AS {spec.natural_key}"
        )
        placeholders[spec.name] = apply_column_defaults(
            placeholder_keys,
            spec,
            {INGESTION_TIMESTAMP: timestamp_ntz_literal(run_time)},
        )
    appended = gold.write_all(placeholders)
    repaired = {
        name: published[name].extended(members) for name, members in appended.items()
    }
    validate_and_publish(gold, {**published, **repaired}, GOLD_TABLES)
    return union_all(
        with_table_name(
            spec.name,
            appended[spec.name]
            .read(spark)
            .select(*spec.keys)
            .toDF("surrogate_key", "natural_key"),
        )
        for spec in DIMENSIONS
    )


def build_address_history(staged: DataFrame) -> DataFrame:
    """Build each customer's SCD Type 2 address history, with a validity period per version."""
    versions = build_scd2_history(staged, "customer_id", DIM_CUSTOMER.attributes)
    validity_columns = ("valid_from", "valid_to", "is_current")
    return versions.selectExpr(
        "customer_id", "version", *DIM_CUSTOMER.attributes, *validity_columns
    )


def merge_product_versions(bronze: DataFrame, gold: Store) -> None:
    """Insert a new version of each changed product and expire the previous one (SCD Type 2).

    The first merge seeds the history from the product dimension, with a null ``valid_from``.
    """
    tables = gold.release().tables
    if PRODUCT_HISTORY in tables:
        history = tables[PRODUCT_HISTORY].read(gold.spark)
    else:
        history = _build_initial_versions(tables[DIM_PRODUCT.name].read(gold.spark))
    merged = gold.write(
        PRODUCT_HISTORY,
        scd2_merge(
            history, extract_dimension_members(bronze, DIM_PRODUCT), DIM_PRODUCT
        ),
    )

    versions = merged.read(gold.spark)
    current_version_check = check_unique(
        versions.where("is_current"), [DIM_PRODUCT.natural_key], primary=True
    )
    surrogate_key_check = check_unique(
        versions, [DIM_PRODUCT.surrogate_key], primary=True
    )
    raise_on_violations(
        with_table_name(PRODUCT_HISTORY, current_version_check, surrogate_key_check)
    )
    gold.publish({PRODUCT_HISTORY: merged})


def _build_initial_versions(dimension: DataFrame) -> DataFrame:
    null_timestamp = "CAST(NULL AS timestamp_ntz)"
    return dimension.drop(INGESTION_TIMESTAMP).selectExpr(
        "*",
        "1 AS version",
        f"{null_timestamp} AS valid_from",
        f"{null_timestamp} AS valid_to",
        "true AS is_current",
    )
