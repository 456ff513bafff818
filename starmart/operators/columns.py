"""Row-level filtering, casting and cleaning. Every function supports both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import exact
from starmart.functions.text import is_missing_text, sql_text
from starmart.functions.times import (
    date_key,
    parse_date,
    parse_timestamp,
    to_utc,
    timestamp_ntz_literal,
    year_month,
)
from starmart.tables import (
    DECIMAL_TYPE,
    NOT_PROVIDED,
    PURCHASE_MONTH,
    PURCHASE_TIMESTAMP,
    SHOP_TIMEZONE,
    INGESTION_TIMESTAMP,
    UNAVAILABLE,
    TableSpec,
)


def exclude_status(
    df: DataFrame, column: str = "order_status", status: str = UNAVAILABLE
) -> DataFrame:
    """Drop the rows whose status is null or exactly ``status``."""
    return df.where(f"{column} != {sql_text(status)}")


def drop_nan_scores(df: DataFrame, column: str = "review_score") -> DataFrame:
    """Drop the rows whose score is null or NaN."""
    return df.where(f"{column} IS NOT NULL AND NOT isnan({column})")


def project_rename(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select only the columns in ``column_mapping`` and rename them to their mapped names."""
    return df.selectExpr(
        *(f"`{old}` AS `{new}`" for old, new in column_mapping.items())
    )


def parse_timestamps(
    df: DataFrame, columns: Sequence[str], timezone: str = SHOP_TIMEZONE
) -> DataFrame:
    """Parse ISO strings into local timestamps in ``timezone``; malformed values become null."""
    return _trim_columns(df, columns).withColumns(
        {column: parse_timestamp(column, timezone) for column in columns}
    )


def parse_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse ISO strings into dates without time zone conversion; malformed values become null."""
    return _trim_columns(df, columns).withColumns(
        {column: parse_date(column) for column in columns}
    )


def localize_timestamps(
    df: DataFrame, column_mapping: Mapping[str, str], timezone: str = SHOP_TIMEZONE
) -> DataFrame:
    """Convert each column in ``column_mapping`` from ``timezone`` to UTC and store it under the mapped name."""
    return df.withColumns(
        {target: to_utc(column, timezone) for column, target in column_mapping.items()}
    )


def cast_numerics(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast numeric columns to the given types. Integer casts truncate; out-of-range values become null."""
    return df.withColumns(
        {
            column: F.expr(f"try_cast({column} AS {dtype})")
            for column, dtype in types.items()
        }
    )


def to_decimal(
    df: DataFrame, columns: Iterable[str], dtype: str = DECIMAL_TYPE
) -> DataFrame:
    """Cast doubles to decimals, rounding half up; NaN and out-of-range values become null."""
    return df.withColumns({column: exact(column, dtype) for column in columns})


def fill_missing_text(
    df: DataFrame, columns: Iterable[str], default: str = NOT_PROVIDED
) -> DataFrame:
    """Replace null, blank and ``nan`` strings with ``default``. Other values are left unchanged and untrimmed."""
    return df.withColumns(
        {
            column: F.when(is_missing_text(column), default).otherwise(F.col(column))
            for column in columns
        }
    )


def add_ingestion_timestamp(df: DataFrame, run_time: datetime) -> DataFrame:
    """Add ``run_time`` to every row as its ingestion timestamp."""
    return df.withColumn(INGESTION_TIMESTAMP, timestamp_ntz_literal(run_time))


def with_purchase_calendar(orders: DataFrame) -> DataFrame:
    """Add the purchase ``date_sk`` and month. The key is derived from the date, so no dimension join is needed."""
    return orders.withColumns(
        {
            "date_sk": date_key(PURCHASE_TIMESTAMP),
            PURCHASE_MONTH: year_month(PURCHASE_TIMESTAMP),
        }
    )


def apply_column_defaults(
    df: DataFrame, spec: TableSpec, defaults: Mapping[str, Column] | None = None
) -> DataFrame:
    """Align ``df`` to the table schema by column name, like an ``INSERT`` with a column list.

    A missing column takes its default, or null if it has none. Nulls in existing columns are preserved.
    """
    input_columns, defaults = set(df.columns), defaults or {}
    if unknown_columns := input_columns - set(spec.columns):
        raise ValueError(
            f"{spec.name} has no column {', '.join(sorted(unknown_columns))}"
        )
    missing_columns = {
        name: defaults.get(name, F.lit(None)).cast(dtype)
        for name, dtype in spec.columns.items()
        if name not in input_columns
    }
    return df.withColumns(missing_columns).selectExpr(*spec.columns)


def with_expensive_column(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add a column through a generator so that Spark does not re-evaluate it in downstream filters."""
    return df.selectExpr("*", f"explode(array({expression})) AS {name}")


def _trim_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.withColumns({column: F.expr(f"trim({column})") for column in columns})
