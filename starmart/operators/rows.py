"""Row filtering, deduplication, counting and generation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import sql_text
from starmart.operators.skew import detect_hot_keys
from starmart.operators.windows import with_group_aggregates
from starmart.runtime import get_shuffle_partitions, union_all
from starmart.tables import INGESTION_TIMESTAMP

_RANGE_CHUNK = 10_000


def select_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``columns``. A key with two sets of attributes appears twice."""
    return df.selectExpr(*columns).distinct()


def count_rows_by_table(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for every table in a single query."""
    return union_all(
        df.selectExpr(f"{sql_text(name)} AS table_name", "count(*) AS row_count")
        for name, df in tables.items()
    )


def preview(
    df: DataFrame, num_rows: int = 5, order_by: Sequence[str | Column] = ()
) -> DataFrame:
    """Return the first ``num_rows`` rows by ``order_by``, or arbitrary rows if no ordering is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(num_rows)


def get_max_per_key(
    df: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Return the maximum tuple of ``value_columns`` per key, compared lexicographically with nulls lowest.

    Uses an aggregate rather than a window, so each map task shuffles only one row for a hot key.
    """
    max_df = df.groupBy(*keys).agg(
        F.expr(f"max(struct({', '.join(value_columns)})) AS greatest")
    )
    return max_df.selectExpr(*keys, "greatest.*")


def filter_latest_load(df: DataFrame, key: str) -> DataFrame:
    """Keep all rows with the latest ingestion timestamp for their key. Rows with a null key are always kept."""
    with_latest_df = with_group_aggregates(
        df, [key], _latest=f"max({INGESTION_TIMESTAMP})"
    )
    return with_latest_df.where(
        f"{key} IS NULL OR {INGESTION_TIMESTAMP} = _latest"
    ).drop("_latest")


def deduplicate_latest_load(df: DataFrame, key: str) -> DataFrame:
    """Apply ``filter_latest_load`` and drop exact duplicates.

    Hot keys are processed separately so that all other keys need only one shuffle.
    """
    hot_keys = detect_hot_keys(df, [key])
    subsets = (
        [df.where(~hot_keys.is_hot()), df.where(hot_keys.is_hot())]
        if hot_keys
        else [df]
    )
    return union_all(
        filter_latest_load(subset_df, key).distinct() for subset_df in subsets
    )


def explode_range(df: DataFrame, start: str, end: str, output_column: str) -> DataFrame:
    """Repeat each row for every integer from ``start`` to ``end`` inclusive, added as ``output_column``.

    Both bounds are SQL expressions. Ranges are chunked and repartitioned, so they can be of any length.
    """
    chunks_df = df.where(f"{start} <= {end}").selectExpr(
        "*",
        f"explode(sequence(CAST({start} AS bigint), CAST({end} AS bigint), {_RANGE_CHUNK})) AS _chunk",
    )
    return (
        chunks_df.repartition(
            get_shuffle_partitions(df.sparkSession), *chunks_df.columns
        )
        .selectExpr(
            "*",
            f"explode(sequence(_chunk, least(_chunk + {_RANGE_CHUNK - 1}, {end}))) AS {output_column}",
        )
        .drop("_chunk")
    )
