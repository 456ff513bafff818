"""Daily time series. Their length is bounded by the date range, so ordinary windows are safe at any data size."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from starmart.functions.times import date_key, year_month
from starmart.tables import ORDER_TIMESTAMP_COLUMNS


def get_date_range(df: DataFrame, column: str) -> tuple[date | None, date | None]:
    """Return the minimum and maximum date in ``column``, or ``(None, None)`` if it has no dates."""
    min_date, max_date = df.selectExpr(f"min({column})", f"max({column})").first()
    return min_date, max_date


def to_sql_date_literal(day: date | None) -> str:
    """Format a date as a Spark SQL literal; ``None`` becomes a typed null."""
    return f"DATE '{day.isoformat()}'" if day else "CAST(NULL AS date)"


def fill_missing_days(
    daily_df: DataFrame,
    keys: Sequence[str],
    start_date: date | None,
    end_date: date | None,
) -> DataFrame:
    """Return a row per key for every ``day`` from ``start_date`` to ``end_date``, zero-filling missing days.

    ``daily_df`` must have one row per key and day, none before ``start_date``; its other columns must be numeric.
    """
    over_clause = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY day)"
    date_ranges = daily_df.where(f"day <= {to_sql_date_literal(end_date)}").selectExpr(
        "*",
        f"IF(lag(day) {over_clause} IS NULL, {to_sql_date_literal(start_date)}, day) AS _from",
        f"coalesce(date_sub(lead(day) {over_clause}, 1), {to_sql_date_literal(end_date)}) AS _to",
    )
    measures = [column for column in daily_df.columns if column not in (*keys, "day")]
    return date_ranges.selectExpr(
        "*", "explode(sequence(_from, _to)) AS _day"
    ).selectExpr(
        *keys,
        "_day AS day",
        *(f"IF(_day = day, {measure}, 0) AS {measure}" for measure in measures),
    )


def build_date_dimension(
    df: DataFrame, time_columns: Sequence[str] = ORDER_TIMESTAMP_COLUMNS
) -> DataFrame:
    """Build one row per day from the earliest to the latest date across ``time_columns``, with ISO week numbers."""
    min_expr = (
        f"array_min(array({', '.join(f'min({column})' for column in time_columns)}))"
    )
    max_expr = (
        f"array_max(array({', '.join(f'max({column})' for column in time_columns)}))"
    )
    dates_df = df.selectExpr(
        f"explode(sequence(to_date({min_expr}), to_date({max_expr}))) AS date"
    )
    return dates_df.withColumns(
        {"date_sk": date_key("date"), "year_month": year_month("date")}
    ).selectExpr(
        "date_sk",
        "date",
        "year(date) AS year",
        "year_month",
        "day(date) AS day",
        "weekofyear(date) AS week",
    )
