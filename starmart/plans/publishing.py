"""Write-audit-publish helpers shared by all jobs: quarantine rejected rows and validate before publishing.

A quarantine table stores the target ``table_name``, the rejection ``reason`` and the full original ``row``.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.constraints import (
    check_not_null,
    check_unique,
    raise_on_violations,
    enforce_constraints,
    with_table_name,
)
from starmart.operators.joins import prefilter_by_join_keys
from starmart.sources.store import Store, WrittenTables
from starmart.operators.joins import prefilter_by_join_keys
from starmart.sources.stored_table import StoredTable
from starmart.tables import TableSpec

QUARANTINE_COLUMNS = ("table_name", "reason", "row")


def get_quarantine_table_name(spec: TableSpec) -> str:
    """Return the name of the table that stores rows rejected while loading ``spec``."""
    return f"{spec.name}_quarantine"


def with_quarantine_columns(
    rows: DataFrame, spec: TableSpec, columns: Iterable[str]
) -> DataFrame:
    """Add ``table_name`` and a ``row`` struct of the given columns; both are null when ``reason`` is null."""
    return rows.selectExpr(
        "*",
        f"IF(reason IS NULL, NULL, '{spec.name}') AS table_name",
        f"IF(reason IS NULL, NULL, struct({', '.join(columns)})) AS row",
    )


def select_quarantined_rows(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the rows with a rejection ``reason``, in the quarantine schema for ``spec``."""
    data_columns = [column for column in rows.columns if column != "reason"]
    return with_quarantine_columns(
        rows.where("reason IS NOT NULL"), spec, data_columns
    ).selectExpr(*QUARANTINE_COLUMNS)


def read_written_tables(
    spark: SparkSession, written: WrittenTables, specs: Iterable[TableSpec]
) -> dict[TableSpec, DataFrame]:
    """Read the ``written`` tables listed in ``specs``, whether or not they are published."""
    return {spec: written[spec.name].read(spark) for spec in specs}


def checked(
    spark: SparkSession, written: WrittenTables, specs: Iterable[TableSpec]
) -> WrittenTables:
    """Validate the tables in ``specs`` and return ``written`` with their maximum key values recorded.

    Raises ``ConstraintViolation`` if any constraint fails.
    """
    max_keys = enforce_constraints(read_written_tables(spark, written, specs))
    return written | {
        spec.name: replace(written[spec.name], greatest=keys)
        for spec, keys in max_keys.items()
    }


def get_merge_target(store: Store, spec: TableSpec) -> StoredTable:
    """A published table to merge into. Its own keys are checked in full only if no earlier job has done so."""
    table = store.release().tables[spec.name]
    return (
        table
        if table.greatest
        else checked(store.spark, {spec.name: table}, [spec])[spec.name]
    )


def validate_merge(
    target_table: StoredTable,
    merged_table: StoredTable,
    spec: TableSpec,
    rows: DataFrame,
) -> StoredTable:
    """Validate a merge of ``rows`` into a ``get_merge_target`` table and return it with updated maximum keys.

    Only keys in ``rows`` can have become duplicates, so the uniqueness checks are limited to those.
    """
    merged_df = merged_table.read(rows.sparkSession)
    uniqueness_checks = (
        check_unique(prefilter_by_join_keys(merged_df, rows, [key]), [key])
        for key in spec.keys
    )
    raise_on_violations(
        with_table_name(
            spec.name,
            check_not_null(rows, [*spec.keys, *spec.foreign_keys]),
            *uniqueness_checks,
        )
    )
    max_keys_df = rows.selectExpr(
        *(
            f"greatest(max({key}), {value}L) AS {key}"
            for key, value in target_table.greatest.items()
        )
    )
    return replace(merged_table, greatest=max_keys_df.first().asDict())


def validate_and_publish(
    store: Store, written: WrittenTables, specs: Iterable[TableSpec]
) -> None:
    """Validate the tables in ``specs``, then publish all ``written`` tables together."""
    store.publish(checked(store.spark, written, specs))
