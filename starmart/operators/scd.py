"""Slowly changing dimensions: SCD Type 1 (overwrite) and SCD Type 2 (versioned history)."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import lookup_join, prefilter_by_join_keys
from starmart.operators.keys import get_next_surrogate_key, surrogate_keys
from starmart.operators.rows import get_max_per_key
from starmart.operators.windows import SplitWindow
from starmart.runtime import materialize, materialize_if_large, union_all
from starmart.tables import INGESTION_TIMESTAMP, TableSpec

# Builds the SQL predicate for when the ``incoming`` row replaces the ``stored`` row.
ReplaceRule = Callable[[TableSpec], str]


def when_different(spec: TableSpec) -> str:
    """Return an update condition that matches when attributes differ, even if the incoming row is older."""
    return f"{_struct_sql('incoming', spec.attributes)} != {_struct_sql('stored', spec.attributes)}"


def when_newer(spec: TableSpec) -> str:
    """Return an update condition that matches when the incoming row is newer.

    Ties go to the greater attribute values, so the result is independent of arrival order.
    """
    comparison_columns = [INGESTION_TIMESTAMP, *spec.attributes]
    return f"{_struct_sql('incoming', comparison_columns)} > {_struct_sql('stored', comparison_columns)}"


def _struct_sql(table_alias: str, columns: Sequence[str]) -> str:
    """Build a SQL struct for null-safe comparison: null fields equal each other and sort below any value."""
    return f"struct({', '.join(f'{table_alias}.{column}' for column in columns)})"


def detect_dimension_changes(
    dimension_df: DataFrame,
    incoming_df: DataFrame,
    spec: TableSpec,
    update_condition: ReplaceRule = when_different,
) -> DataFrame:
    """Return the incoming rows that change the dimension, labeled with an ``action`` column.

    ``incoming_df`` must have one row per natural key. An ``updated`` row keeps the existing
    surrogate key; an ``inserted`` row has a null one.
    """
    stored_df = prefilter_by_join_keys(dimension_df, incoming_df, [spec.natural_key])
    joined_df = incoming_df.alias("incoming").join(
        stored_df.alias("stored"), spec.natural_key, "left"
    )
    is_new = f"stored.{spec.surrogate_key} IS NULL"
    return joined_df.where(f"{is_new} OR {update_condition(spec)}").selectExpr(
        f"stored.{spec.surrogate_key}",
        *(
            f"incoming.{column}"
            for column in spec.columns
            if column != spec.surrogate_key
        ),
        f"IF({is_new}, 'inserted', 'updated') AS action",
    )


def build_scd1_rows(
    changes_df: DataFrame, spec: TableSpec, start_key: int
) -> DataFrame:
    """Build the rows to upsert from ``detect_dimension_changes`` output. New surrogate keys begin at ``start_key``."""
    inserts_df = surrogate_keys(
        changes_df.where("action = 'inserted'"),
        [spec.natural_key],
        spec.surrogate_key,
        start_key,
    )
    return union_all(
        df.selectExpr(*spec.columns)
        for df in (changes_df.where("action = 'updated'"), inserts_df)
    )


def build_scd2_history(
    observations_df: DataFrame,
    key: str,
    attributes: Sequence[str],
    timestamp_column: str = INGESTION_TIMESTAMP,
) -> DataFrame:
    """Build an SCD2 history with one row per key and period of unchanged attributes, ``[valid_from, valid_to)``.

    Timestamp ties resolve to the greatest attribute values. Rows with a null key are ignored.
    """
    return _build_versions(
        _observations_to_states(observations_df, key, attributes, timestamp_column),
        key,
        attributes,
    )


def scd2_merge(
    history_df: DataFrame,
    observations_df: DataFrame,
    spec: TableSpec,
    timestamp_column: str = INGESTION_TIMESTAMP,
) -> DataFrame:
    """Merge observations newer than each member's current ``valid_from`` into a surrogate-keyed SCD2 history.

    Closed versions are never rewritten, so replaying previously merged observations is a no-op.
    Every new version gets a new surrogate key.
    """
    key = spec.natural_key
    surrogate_key = spec.surrogate_key
    current_df = history_df.where("is_current")
    current_start_df = current_df.where("valid_from IS NOT NULL").selectExpr(
        key, "valid_from AS _began"
    )
    states_df = lookup_join(
        materialize_if_large(
            _observations_to_states(
                observations_df, key, spec.attributes, timestamp_column
            )
        ),
        current_start_df,
        [key],
    )
    new_states_df = states_df.where("_began IS NULL OR valid_from > _began").drop(
        "_began"
    )
    current_states_df = current_df.selectExpr(
        surrogate_key, key, *spec.attributes, "valid_from", "version AS _step"
    )
    versions_df = materialize(
        _build_versions(
            current_states_df.unionByName(new_states_df, allowMissingColumns=True),
            key,
            spec.attributes,
        )
    )

    new_versions_df = versions_df.where(f"{surrogate_key} IS NULL")
    inserts_df = surrogate_keys(
        new_versions_df,
        [key, "version"],
        surrogate_key,
        get_next_surrogate_key(surrogate_key, history_df),
    )
    return union_all(
        [
            history_df.where("NOT is_current"),
            versions_df.where(f"{surrogate_key} IS NOT NULL"),
            inserts_df,
        ]
    )


def _observations_to_states(
    observations_df: DataFrame,
    key: str,
    attributes: Sequence[str],
    timestamp_column: str,
) -> DataFrame:
    states_df = get_max_per_key(
        observations_df.where(f"{key} IS NOT NULL"), [key, timestamp_column], attributes
    )
    return states_df.selectExpr(
        key, *attributes, f"{timestamp_column} AS valid_from", "1 AS _step"
    )


def _build_versions(
    states_df: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Drop consecutive duplicate states and number the remaining versions by the running sum of ``_step``."""
    timeline_df = materialize_if_large(states_df).selectExpr(
        "*", f"struct({', '.join(attributes)}) AS _state"
    )
    changes_df = (
        SplitWindow.over(timeline_df, [key], ["valid_from"])
        .with_previous("_before", "_state")
        .where("_state IS DISTINCT FROM _before")
        .with_running_sum("version", "_step")
        .with_next("valid_to", "valid_from")
        .result()
    )
    versions_df = changes_df.withColumns(
        {
            "version": F.expr("CAST(version AS int)"),
            "is_current": F.expr("valid_to IS NULL"),
        }
    )
    return versions_df.drop("_state", "_before", "_step")
