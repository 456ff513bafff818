"""Streaming alerts for key conflicts that would break the gold load and for post-purchase address changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.operators.columns import exclude_status
from starmart.operators.joins import lookup_join, prefilter_by_join_keys
from starmart.plans.silver import select_entity_columns
from starmart.runtime import materialize, materialize_if_large, union_all
from starmart.sources.store import Store, WrittenTables
from starmart.streaming.sinks import append_to_tables, publish_batches
from starmart.tables import (
    SILVER_CUSTOMERS,
    SILVER_PRODUCTS,
    INGESTION_TIMESTAMP,
    TIMESTAMP_TYPE,
    TableSpec,
)

KEY_CONFLICTS = TableSpec(
    "key_conflicts",
    {
        "entity": "string",
        "key_value": "string",
        "versions": "bigint",
        "first_seen": TIMESTAMP_TYPE,
        "conflict_since": TIMESTAMP_TYPE,
    },
)
ADDRESS_ALERTS = TableSpec(
    "address_alerts",
    {
        "order_id": "string",
        "customer_id": "string",
        "order_zip": "int",
        "staged_zip": "int",
    },
)

_ENTITIES = {"customer": SILVER_CUSTOMERS, "product": SILVER_PRODUCTS}
_ENTITY_KEY = ["entity", "key_value"]
_VERSIONS_TABLE = "key_versions"
_ZIP_OBSERVATIONS_TABLE = "zip_sightings"
_ALERT_WINDOW_DAYS = 7


def monitor_key_conflicts(
    bronze: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of the customers and products seen with more than one set of attributes.

    A stateful aggregation tracks the earliest timestamp of each version. Only new versions and earlier
    timestamps are logged, and conflicts are recomputed and upserted only for the affected keys.
    """
    store.ensure_tables([KEY_CONFLICTS])
    observations = union_all(
        select_entity_columns(
            exclude_status(bronze), spec, INGESTION_TIMESTAMP
        ).selectExpr(
            f"'{entity}' AS entity",
            f"{spec.natural_key} AS key_value",
            f"{_version_json_sql(spec)} AS version",
            f"{INGESTION_TIMESTAMP} AS first_seen",
        )
        for entity, spec in _ENTITIES.items()
    )

    def write_batch(batch_df: DataFrame) -> WrittenTables:
        spark = store.spark
        tables = store.release().tables
        updates_df = materialize(batch_df)
        if _VERSIONS_TABLE in tables:
            existing_df = prefilter_by_join_keys(
                tables[_VERSIONS_TABLE].read(spark), updates_df, _ENTITY_KEY
            )
            updates_df = updates_df.join(existing_df, updates_df.columns, "left_anti")
        updates_table = store.write(_VERSIONS_TABLE, updates_df)
        version_log = append_to_tables(
            store, {_VERSIONS_TABLE: updates_table}, compact=_deduplicate_versions
        )[_VERSIONS_TABLE]
        affected_keys = updates_table.read(spark).select(*_ENTITY_KEY).distinct()
        versions = materialize_if_large(
            _deduplicate_versions(
                lookup_join(
                    version_log.read(spark), affected_keys, _ENTITY_KEY, "left_semi"
                )
            )
        )
        conflicts = store.write_delta(
            KEY_CONFLICTS.name,
            tables[KEY_CONFLICTS.name],
            _find_key_conflicts(versions),
            _ENTITY_KEY,
        )
        return {_VERSIONS_TABLE: version_log, KEY_CONFLICTS.name: conflicts}

    distinct_versions = _deduplicate_versions(
        observations.where("key_value IS NOT NULL")
    )
    return publish_batches(
        distinct_versions, store, "key_conflicts", write_batch, every
    )


def _version_json_sql(spec: TableSpec) -> str:
    """Return SQL that serializes an entity's attributes as JSON. Adding zero normalizes -0.0 to 0.0 so they match."""
    exprs = (
        f"{name} + 0D AS {name}" if name in spec.of_type("double") else name
        for name in spec.attributes
    )
    return f"to_json(struct({', '.join(exprs)}))"


def _deduplicate_versions(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy(*_ENTITY_KEY, "version").agg(
        F.expr("min(first_seen) AS first_seen")
    )


def _find_key_conflicts(versions: DataFrame) -> DataFrame:
    version_counts = versions.groupBy(*_ENTITY_KEY).agg(
        F.expr("count(*) AS versions"), F.expr("min(first_seen) AS first_seen")
    )
    # Filtering on the row number lets each task keep only two versions per key before the shuffle.
    row_number_expr = "row_number() OVER (PARTITION BY entity, key_value ORDER BY first_seen) AS place"
    conflict_starts = (
        versions.selectExpr("*", row_number_expr)
        .where("place = 2")
        .selectExpr(*_ENTITY_KEY, "first_seen AS conflict_since")
    )
    return version_counts.where("versions > 1").join(conflict_starts, _ENTITY_KEY)


def monitor_address_changes(
    bronze: DataFrame, staged: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append an alert for each order whose customer is staged with a different zip prefix in the week after purchase.

    Either stream may arrive first. Staged rows are aggregated to the earliest and latest timestamp per
    customer, zip prefix and calendar week. The alert window spans the end of one such week and the start of
    the next, so those two timestamps suffice. This avoids joining a high-volume customer's orders to all
    of their staged rows.
    """
    store.ensure_tables([ADDRESS_ALERTS])
    purchases = exclude_status(bronze).selectExpr(
        "order_id",
        "order_purchase_timestamp AS bought_at",
        "customer_id",
        "customer_zip_code_prefix AS zip",
    )
    addresses = staged.selectExpr(
        "customer_id",
        "customer_zip_code_prefix AS zip",
        f"{INGESTION_TIMESTAMP} AS earliest",
        f"{INGESTION_TIMESTAMP} AS latest",
    )
    week_expr = f"floor(unix_date(to_date(coalesce(bought_at, earliest))) / {_ALERT_WINDOW_DAYS}) AS week"
    observations = (
        purchases.dropna()
        .unionByName(addresses.dropna(), allowMissingColumns=True)
        .selectExpr("*", week_expr)
    )

    def write_batch(batch_df: DataFrame) -> WrittenTables:
        batch_table = store.write(
            _ZIP_OBSERVATIONS_TABLE, _aggregate_weekly_observations(batch_df)
        )
        history_table = store.release().tables.get(_ZIP_OBSERVATIONS_TABLE)
        new_df = batch_table.read(store.spark)
        matches = [_find_address_changes(new_df, new_df)]
        if history_table:
            history_df = _prune_to_matching_weeks(
                history_table.read(store.spark), new_df
            )
            matches += [
                _find_address_changes(new_df, history_df),
                _find_address_changes(history_df, new_df),
            ]
        candidates = materialize_if_large(union_all(matches).distinct())
        join_keys = list(ADDRESS_ALERTS.columns)
        new_alerts = candidates.join(
            prefilter_by_join_keys(
                store.read(ADDRESS_ALERTS.name), candidates, join_keys
            ),
            join_keys,
            "left_anti",
        )
        alert_tables = append_to_tables(
            store, store.write_all({ADDRESS_ALERTS.name: new_alerts})
        )
        return alert_tables | append_to_tables(
            store,
            {_ZIP_OBSERVATIONS_TABLE: batch_table},
            compact=_aggregate_weekly_observations,
        )

    return publish_batches(observations, store, "address_alerts", write_batch, every)


def _aggregate_weekly_observations(sightings: DataFrame) -> DataFrame:
    """Deduplicate purchases and aggregate staged rows (null ``order_id``) by customer, zip prefix and week."""
    return sightings.groupBy("customer_id", "week", "zip", "order_id", "bought_at").agg(
        F.expr("min(earliest) AS earliest"), F.expr("max(latest) AS latest")
    )


def _prune_to_matching_weeks(history_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Filter the history to the weeks that can match the batch, so the Parquet scan skips other weeks' files."""
    min_week, max_week = new_df.selectExpr("min(week) - 1", "max(week) + 1").first()
    return history_df.where(F.col("week").between(min_week, max_week))


def _find_address_changes(purchases: DataFrame, addresses: DataFrame) -> DataFrame:
    orders = purchases.where("order_id IS NOT NULL").selectExpr(
        "order_id",
        "customer_id",
        "zip AS order_zip",
        "bought_at",
        "explode(array(week, week + 1)) AS week",
    )
    weekly_addresses = addresses.where("order_id IS NULL").selectExpr(
        "customer_id", "week", "zip AS staged_zip", "earliest", "latest"
    )
    in_alert_window = f"latest >= bought_at AND earliest <= bought_at + INTERVAL {_ALERT_WINDOW_DAYS} DAYS"
    matched = lookup_join(
        orders, weekly_addresses, ["customer_id", "week"], "inner"
    ).where(f"order_zip != staged_zip AND {in_alert_window}")
    return matched.selectExpr(*ADDRESS_ALERTS.columns)
