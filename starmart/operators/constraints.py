"""Not-null, unique and foreign-key constraints implemented as queries, since Parquet does not enforce them.

Every check returns its violations as ``column_name``, ``rule``, ``key_value`` and ``row_count``.
Counts are partially aggregated before the shuffle, so even a heavily skewed key costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starmart.functions.text import sql_text
from starmart.operators.joins import prefilter_by_join_keys
from starmart.operators.skew import detect_hot_keys
from starmart.runtime import union_all
from starmart.tables import TableSpec

NULL_KEY = "null_key"
REPEATED_KEY = "repeated_key"


class ConstraintViolation(Exception):
    """Raised when failed constraints prevent tables from being published. Details are in ``violations``."""

    def __init__(self, message: str, violations: DataFrame):
        super().__init__(message)
        self.violations = violations


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one violation for each column that contains nulls."""
    null_counts = ", ".join(
        f"struct('{name}' AS column_name, count_if({name} IS NULL) AS row_count)"
        for name in columns
    )
    return (
        df.selectExpr(f"inline(array({null_counts}))")
        .where("row_count > 0")
        .selectExpr(
            "column_name",
            "'not_null' AS rule",
            "CAST(NULL AS string) AS key_value",
            "row_count",
        )
    )


def check_unique(
    df: DataFrame, columns: Sequence[str], primary: bool = False
) -> DataFrame:
    """Return one violation per duplicate value in each column. A ``primary`` key must also be non-null."""
    return union_all(
        df.groupBy(name)
        .count()
        .where(
            f"count > 1 OR {name} IS NULL"
            if primary
            else f"count > 1 AND {name} IS NOT NULL"
        )
        .selectExpr(
            f"'{name}' AS column_name",
            f"IF({name} IS NULL, 'not_null', 'unique') AS rule",
            f"CAST({name} AS string) AS key_value",
            "count AS row_count",
        )
        for name in columns
    )


def check_foreign_key(child: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """Return one violation for each key reported by ``find_missing_keys``."""
    return find_missing_keys(child, parent, column).selectExpr(
        f"'{column}' AS column_name",
        "'foreign_key' AS rule",
        f"CAST({column} AS string) AS key_value",
        "row_count",
    )


def find_missing_keys(child: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """Return the child's non-null ``column`` values that are missing from the parent, with their ``row_count``."""
    child_keys = (
        child.where(f"{column} IS NOT NULL")
        .groupBy(column)
        .agg(F.expr("count(*) AS row_count"))
    )
    # Use an outer join because Spark may push an anti-join below the aggregation.
    joined_df = child_keys.join(
        prefilter_by_join_keys(parent, child_keys, [column]).selectExpr(
            column, "true AS _found"
        ),
        column,
        "left",
    )
    return joined_df.where("_found IS NULL").drop("_found")


def with_table_name(name: str, *checks: DataFrame) -> DataFrame:
    """Union ``checks`` and prepend a ``table_name`` column."""
    return union_all(checks).selectExpr(f"{sql_text(name)} AS table_name", "*")


def find_violations(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Check the keys declared in the specs, and each foreign key whose parent is in ``tables``."""
    reports = []
    for spec, df in tables.items():
        checks = [check_unique(df, spec.keys, primary=True)]
        if spec.parents:
            checks.append(check_not_null(df, spec.foreign_keys))
            parents = [parent for parent in spec.parents if parent in tables]
            checks += [
                check_foreign_key(df, tables[parent], parent.surrogate_key)
                for parent in parents
            ]
        reports.append(with_table_name(spec.name, *checks))
    return union_all(reports)


def raise_on_violations(violations: DataFrame) -> None:
    """Raise ``ConstraintViolation`` listing each failed constraint, unless ``violations`` is empty."""
    failures = (
        violations.groupBy("table_name", "column_name", "rule")
        .agg(F.sum("row_count"))
        .collect()
    )
    if failures:
        messages = (
            f"{table}.{column} breaks {rule} on {count} rows"
            for table, column, rule, count in sorted(failures)
        )
        raise ConstraintViolation("; ".join(messages), violations)


def enforce_constraints(
    tables: Mapping[TableSpec, DataFrame],
) -> dict[TableSpec, dict[str, int]]:
    """Enforce key constraints and referential integrity, and return the maximum of each integer key, or 0.

    Newly generated surrogate keys are contiguous, so any foreign key within the parent's range exists.
    The full violation search runs only when counts and ranges cannot prove that the tables are valid.
    """
    profiles_df = union_all(
        with_table_name(
            spec.name, _profile_key(df, column, is_unique=column in spec.keys)
        )
        for spec, df in tables.items()
        for column in (*spec.keys, *spec.foreign_keys)
    )
    profiles = {(row.table_name, row.column_name): row for row in profiles_df.collect()}
    relationships = [
        (spec, parent, parent.surrogate_key)
        for spec in tables
        for parent in spec.parents
        if parent in tables
    ]
    all_covered = all(
        _covers_key_range(profiles[parent.name, key], profiles[child.name, key])
        for child, parent, key in relationships
    )
    if not all_covered or any(row.faults for row in profiles.values()):
        raise_on_violations(find_violations(tables))
    integer_keys = {
        spec: filter(None, (spec.surrogate_key, *spec.foreign_keys)) for spec in tables
    }
    return {
        spec: {key: profiles[spec.name, key].greatest or 0 for key in keys}
        for spec, keys in integer_keys.items()
    }


def _profile_key(df: DataFrame, column: str, is_unique: bool) -> DataFrame:
    key_counts = (
        df.groupBy(column).count() if is_unique else df.selectExpr(column, "1 AS count")
    )
    numeric_expr = (
        column if dict(df.dtypes)[column] == "bigint" else "CAST(NULL AS bigint)"
    )
    return key_counts.selectExpr(
        f"'{column}' AS column_name",
        f"count_if({column} IS NULL OR count > 1) AS faults",
        "count(*) AS size",
        f"min({numeric_expr}) AS least",
        f"max({numeric_expr}) AS greatest",
    )


def _covers_key_range(parent: Row, child: Row) -> bool:
    if child.least is None or parent.least is None:
        return child.least is None
    is_contiguous = parent.greatest - parent.least + 1 == parent.size
    return (
        is_contiguous
        and parent.least <= child.least
        and child.greatest <= parent.greatest
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the non-null values of ``key`` that appear in more than one row."""
    return (
        df.where(f"{key} IS NOT NULL")
        .groupBy(key)
        .count()
        .where("count > 1")
        .drop("count")
    )


def split_null_and_hot_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be unique, and rows with a null or hot key tagged with a ``reason``.

    A hot key is always a duplicate, so its rows can be rejected without a shuffle.
    The remaining rows are safe to partition by the key.
    """
    is_null_or_hot = F.col(key).isNull() | detect_hot_keys(df, [key]).is_hot()
    reason = F.expr(f"IF({key} IS NULL, '{NULL_KEY}', '{REPEATED_KEY}')")
    return df.where(~is_null_or_hot), df.where(is_null_or_hot).withColumn(
        "reason", reason
    )


def compute_key_statistics(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Profile each table's natural key by counting rows, null-key rows, distinct keys and duplicate keys."""
    reports = []
    for spec, df in tables.items():
        key = spec.natural_key
        statistics = (
            df.groupBy(key)
            .count()
            .selectExpr(
                "coalesce(sum(count), 0) AS row_count",
                f"coalesce(sum(count) FILTER (WHERE {key} IS NULL), 0) AS null_key_rows",
                f"count({key}) AS distinct_keys",
                f"count({key}) FILTER (WHERE count > 1) AS repeated_keys",
            )
        )
        reports.append(with_table_name(spec.name, statistics))
    return union_all(reports)
