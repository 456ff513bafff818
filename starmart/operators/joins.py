"""Many-to-one joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.skew import HotKeys, detect_hot_keys, detect_hot_keys_for_each
from starmart.operators.windows import SplitWindow
from starmart.runtime import is_small


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key; ``how`` is left, inner, semi or anti.

    A table within the broadcast threshold is left for Spark to broadcast. Otherwise, hot keys are salted
    across several tasks, and only the lookup rows for those keys are replicated to each. Pass
    the ``hot`` keys if they are already known, or cheaper to detect before ``df`` is computed.
    """
    if is_small(lookup_df):
        return df.join(lookup_df, list(on), how)
    hot = detect_hot_keys(df, on) if hot is None else hot
    return _salted_join(
        _with_salt_seed(df, on) if hot else df,
        prefilter_by_join_keys(lookup_df, df, on),
        on,
        how,
        hot,
    ).drop("_seed")


def lookup_join_all(
    df: DataFrame, lookups: Mapping[str, DataFrame], unique_key: str | None = None
) -> DataFrame:
    """Apply a left ``lookup_join`` for each entry of ``lookups``, which maps join keys to lookup tables.

    Pass ``unique_key`` if ``df`` has one: downstream filters are then pushed down to the scan even with salting.
    """
    large_table_keys = [
        key for key, lookup_df in lookups.items() if not is_small(lookup_df)
    ]
    hot_keys = dict(
        zip(
            large_table_keys,
            detect_hot_keys_for_each(df, [[key] for key in large_table_keys]),
        )
    )
    joined_df = (
        _with_salt_seed(df, large_table_keys, unique_key)
        if any(hot_keys.values())
        else df
    )
    for key, lookup_df in lookups.items():
        if key in large_table_keys:
            joined_df = _salted_join(
                joined_df,
                prefilter_by_join_keys(lookup_df, df, [key]),
                [key],
                "left",
                hot_keys[key],
            )
        else:
            joined_df = joined_df.join(lookup_df, key, "left")
    return joined_df.drop("_seed")


def prefilter_by_join_keys(
    lookup_df: DataFrame, df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Semi-join a large ``lookup_df`` to the keys of a small ``df``; otherwise return it unchanged.

    Spark cannot broadcast the preserved side of an outer join, and would shuffle the whole table for a small delta.
    """
    if is_small(df) and not is_small(lookup_df):
        return lookup_df.join(df.select(*on), list(on), "left_semi")
    return lookup_df


def shuffle_join(
    left: DataFrame, right: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join of two tables that both grow with the input, so that neither is broadcast.

    Spark estimates a side's size from its files and counts an array as one value, even after exploding it. It could
    therefore collect into one process a side that is many times larger than the broadcast threshold.
    """
    return left.join(right.hint("merge"), on, how)


def _with_salt_seed(
    df: DataFrame, keys: Sequence[str], unique_key: str | None = None
) -> DataFrame:
    """Add the ``_seed`` column that salts derive from, once for all joins so that each one redistributes the rows.

    Without a unique key, the seed uses the input partition ID. Unlike a random number it is stable across task
    retries, and unlike a row hash it can separate exact duplicates. However, it blocks predicate pushdown.
    """
    seed = (
        F.xxhash64(unique_key)
        if unique_key
        else F.spark_partition_id() + F.hash(*keys).cast("bigint")
    )
    return df.withColumn("_seed", seed)


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str, hot: HotKeys
) -> DataFrame:
    if not hot:
        return df.join(lookup_df, list(on), how)
    if [df.schema[key].dataType for key in on] != [
        lookup_df.schema[key].dataType for key in on
    ]:
        raise TypeError(
            f"Both sides of a lookup must give {', '.join(on)} the same type"
        )
    salted_df = df.withColumn("_salt", F.pmod("_seed", hot.piece_count()))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), hot.piece_count() - 1))
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def as_of_join(
    df: DataFrame, changes: DataFrame, key: str, row_time: str, change_time: str
) -> DataFrame:
    """Join each row to the latest change for its key at or before the row's timestamp.

    ``changes`` must have at most one row per key and timestamp. Null keys and timestamps never match. Both
    inputs are unioned into one timeline per key, so rows are never paired with superseded changes.
    """
    change_columns = [column for column in changes.columns if column != key]
    change_events = changes.where(
        f"{key} IS NOT NULL AND {change_time} IS NOT NULL"
    ).selectExpr(
        key,
        f"{change_time} AS {row_time}",
        "false AS _is_row",
        f"struct({', '.join(change_columns)}) AS _change",
    )
    timeline = df.selectExpr("*", "true AS _is_row").unionByName(
        change_events, allowMissingColumns=True
    )
    filled_df = (
        SplitWindow.over(timeline, [key], [row_time, "_is_row"])
        .with_previous("_in_force", "_change")
        .result()
    )
    return filled_df.where("_is_row").selectExpr(*df.columns, "_in_force.*")
