"""Data skew detection: find hot keys with too many rows for a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.runtime import is_small, get_shuffle_partitions

# Key frequencies are estimated from a sample, as Spark does for range boundaries. The estimate
# only affects partitioning, never query results.
PROBE_FRACTION = 0.01
_MIN_SAMPLE_HITS = 20

# Duplicates compress so well that files small enough to broadcast can still be heavily skewed.
# Skip sampling only for inputs below this fraction of the broadcast threshold.
_SKIP_SAMPLING_FRACTION = 0.1

# A key is hot when it exceeds half the average rows per task. Its splits are smaller still, since
# hash partitioning can assign several of them to the same task.
_HOT_KEYS_PER_TASK = 2
_SPLITS_PER_TASK = 8


@dataclass(frozen=True)
class HotKeys:
    """The hot values of the SQL expression ``key``, each mapped to its number of splits in ``pieces``.

    Every hot value occurs in multiple rows. With P shuffle partitions there are fewer than 2P hot
    values, regardless of table size.
    """

    key: str
    pieces: dict[Any, int] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def piece_count(self) -> Column:
        """Return a column with the number of splits for each row's key, or 1 if the key is not hot."""
        key, split_count = F.expr(self.key), F.lit(1)
        for num_splits in set(self.pieces.values()):
            values = [
                value
                for value, value_splits in self.pieces.items()
                if value_splits == num_splits
            ]
            split_count = F.when(_null_safe_isin(key, values), num_splits).otherwise(
                split_count
            )
        return split_count

    def is_hot(self) -> Column:
        """Return a non-null boolean column indicating whether each row's key is hot."""
        return _null_safe_isin(F.expr(self.key), list(self.pieces))


def detect_hot_keys(rows: DataFrame, columns: Sequence[str]) -> HotKeys:
    """Detect the hot values of the key composed of ``columns``."""
    return detect_hot_keys_for_each(rows, [columns])[0]


def detect_hot_keys_for_each(
    rows: DataFrame, keys: Sequence[Sequence[str]]
) -> list[HotKeys]:
    """Detect hot values for several keys in a single scan of their columns. Very small tables report none."""
    results = [HotKeys(_scalar_key_sql(rows, columns)) for columns in keys]
    if not keys or is_small(rows, _SKIP_SAMPLING_FRACTION):
        return results
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    keys_df = rows.selectExpr(
        *(f"{hot_keys.key} AS key_{index}" for index, hot_keys in enumerate(results))
    )
    key_columns = keys_df.columns
    counts_df = (
        keys_df.sample(PROBE_FRACTION, seed=0)
        .groupingSets([[], *([name] for name in key_columns)], *key_columns)
        .agg(
            F.expr("count(*) AS hits"),
            *(F.expr(f"grouping({name}) = 0 AS by_{name}") for name in key_columns),
        )
    )
    # The grand total sorts first, and the limit leaves room for every possible hot value after it.
    max_rows = 1 + len(keys) * num_partitions * _HOT_KEYS_PER_TASK
    top_counts = (
        counts_df.where(f"hits >= {_MIN_SAMPLE_HITS}")
        .orderBy(F.desc("hits"))
        .take(max_rows)
    )
    for row in top_counts:
        skew_ratio = row.hits * num_partitions / top_counts[0].hits
        for name, hot_keys in zip(key_columns, results):
            if row[f"by_{name}"] and skew_ratio * _HOT_KEYS_PER_TASK > 1:
                hot_keys.pieces[row[name]] = 2 ** math.ceil(
                    math.log2(skew_ratio * _SPLITS_PER_TASK)
                )
    return results


def _scalar_key_sql(rows: DataFrame, columns: Sequence[str]) -> str:
    """Return the key as a scalar SQL expression: a single string or integer column as is, otherwise a hash."""
    is_simple_key = len(columns) == 1 and dict(rows.dtypes)[columns[0]] in (
        "string",
        "int",
        "bigint",
    )
    return columns[0] if is_simple_key else f"xxhash64({', '.join(columns)})"


def _null_safe_isin(key: Column, values: list) -> Column:
    """Build a null-safe ``IN`` predicate: null matches null and the result is never null."""
    non_null_match = key.isNotNull() & key.isin(
        [value for value in values if value is not None]
    )
    return key.isNull() | non_null_match if None in values else non_null_match
