"""Dense surrogate key generation without a database sequence, and surrogate key lookup by natural key.

Rows are split into ordered blocks. A row's key is its position in its block plus the row count of all
preceding blocks, which avoids a single-partition window. Only block counts are collected to the driver.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.columns import project_rename
from starmart.operators.joins import lookup_join_all
from starmart.runtime import materialize, get_shuffle_partitions, union_all
from starmart.tables import SILVER_SOURCE, TableSpec

# Use several blocks per task to reduce skew from hash partitioning collisions.
_BLOCKS_PER_TASK = 16


def surrogate_keys(
    rows: DataFrame, natural_key: Sequence[str], name: str, start: int = 1
) -> DataFrame:
    """Assign consecutive surrogate keys from ``start`` to rows that are unique on ``natural_key``.

    Keys are ordered by the MD5 digest of the natural key. Digests are uniformly distributed, so block
    boundaries need no sampling or materialization, and the same input gets the same keys on any cluster.
    """
    blocks_df = _with_digest_blocks(rows, natural_key)
    row_number = F.row_number().over(
        Window.partitionBy("_block").orderBy("_digest", *natural_key)
    )
    return blocks_df.withColumn(
        name, _block_start_key(blocks_df, start) + row_number - 1
    ).drop("_digest", "_block")


def assign_surrogate_keys_where_unique(
    rows: DataFrame, natural_key: str, name: str
) -> DataFrame:
    """Assign keys as in ``surrogate_keys``, leaving them null for rows with a duplicate natural key.

    Natural keys must be non-null. Block sizes are computed from the key column alone. A single shuffle
    of the full rows then both detects duplicates and numbers the unique rows.
    """
    unique_keys_df = rows.groupBy(natural_key).count().where("count = 1")
    start_key = _block_start_key(
        _with_digest_blocks(unique_keys_df, [natural_key]), start=1
    )

    key_window = Window.partitionBy("_block", "_digest", natural_key)
    running_window = (
        Window.partitionBy("_block")
        .orderBy("_digest", natural_key)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        _with_digest_blocks(rows, [natural_key])
        .repartition("_block")
        .withColumn("_alone", F.count("*").over(key_window) == 1)
        .withColumn(
            name,
            F.when(
                F.col("_alone"),
                start_key + F.count_if("_alone").over(running_window) - 1,
            ),
        )
        .drop("_digest", "_block", "_alone")
    )


def sorted_surrogate_keys(
    rows: DataFrame, order_by: Sequence[str], name: str, start: int = 1
) -> DataFrame:
    """Assign consecutive surrogate keys from ``start``, ascending by ``order_by`` with nulls first.

    The sorted blocks are materialized because Spark resamples range boundaries each time it evaluates
    the plan. The lower 33 bits of ``monotonically_increasing_id`` are the row offset within a partition.
    """
    sorted_df = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    blocks_df = materialize(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _block",
            f"monotonically_increasing_id() & {2**33 - 1} AS _offset",
        )
    )
    return blocks_df.withColumn(
        name, _block_start_key(blocks_df, start) + F.col("_offset")
    ).drop("_block", "_offset")


def _with_digest_blocks(rows: DataFrame, natural_key: Sequence[str]) -> DataFrame:
    """Add ``_digest`` (the first 60 bits of the key's MD5) and ``_block`` (derived from its upper 30 bits)."""
    block_count = _BLOCKS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    digest_sql = f"CAST(conv(left(md5(concat_ws('/', {', '.join(natural_key)})), 15), 16, 10) AS bigint) AS _digest"
    block_sql = f"CAST(shiftright(shiftright(_digest, 30) * {block_count}, 30) AS int) AS _block"
    return rows.selectExpr("*", digest_sql).selectExpr("*", block_sql)


def _block_start_key(blocks_df: DataFrame, start: int) -> Column:
    block_sizes = dict(blocks_df.groupBy("_block").count().collect())
    start_keys = accumulate(
        (block_sizes.get(block, 0) for block in range(max(block_sizes, default=0))),
        initial=start,
    )
    return F.expr(
        f"from_json('{json.dumps(list(start_keys))}', 'array<bigint>')[_block]"
    )


def get_next_surrogate_key(column: str, *tables: DataFrame) -> int:
    """Return the maximum of ``column`` across the tables plus one, or 1 if they are all empty."""
    keys_df = union_all(table.selectExpr(column) for table in tables)
    return keys_df.selectExpr(f"coalesce(max({column}), 0) + 1").first()[0]


def lookup_surrogate_keys(
    orders_df: DataFrame, dimensions: Mapping[TableSpec, DataFrame]
) -> DataFrame:
    """Join each dimension's surrogate key onto the orders by natural key; unmatched keys yield null."""
    key_maps = {}
    for spec, dimension_df in dimensions.items():
        join_key = SILVER_SOURCE[spec].natural_key
        key_maps[join_key] = project_rename(
            dimension_df,
            {spec.natural_key: join_key, spec.surrogate_key: spec.surrogate_key},
        )
    return lookup_join_all(orders_df, key_maps)
