"""Skew-tolerant window functions for groups of any size, including global windows.

Spark processes each window partition in a single task. Here, oversized groups are range-partitioned
into consecutive blocks. The window is evaluated within each block, and a one-row summary per block
propagates sums and lag/lead values across block boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starmart.operators.skew import detect_hot_keys
from starmart.runtime import materialize, materialize_if_large

_BLOCK = "_block"
_SUMMARY = "_summary"


@dataclass(frozen=True)
class SplitWindow:
    """Builder for window columns over rows partitioned by ``keys`` and sorted ascending by ``order_by``.

    ``blocks`` holds the rows of the groups that were split, or None if none were. Input columns
    must exist when the window is created, or be added before the most recent ``where`` call.
    """

    rows: DataFrame
    keys: Sequence[str]
    order_by: Sequence[str]
    blocks: DataFrame | None = None

    @classmethod
    def over(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> SplitWindow:
        """Create the window, splitting hot keys into blocks. Without keys, the window is global and always split."""
        if not keys:
            blocks_df = _split_into_range_blocks(df, order_by)
            return cls(blocks_df, keys, order_by, blocks_df)
        hot_keys = detect_hot_keys(df, keys)
        if not hot_keys:
            return cls(df, keys, order_by)
        is_hot = hot_keys.is_hot()
        blocks_df = _split_into_range_blocks(df.where(is_hot), [*keys, *order_by])
        return cls(
            df.where(~is_hot).unionByName(blocks_df, allowMissingColumns=True),
            keys,
            order_by,
            blocks_df,
        )

    def with_running_sum(self, name: str, column: str | Column) -> SplitWindow:
        """Add the running sum of a non-null column within each group, including the current row."""
        inside = F.sum(column).over(
            self._inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return self._with(
            name,
            inside,
            F.sum(column),
            lambda summary_window: F.sum(_SUMMARY).over(
                _preceding_frame(summary_window)
            ),
            _add_block_offset,
        )

    def with_total(self, name: str, column: str) -> SplitWindow:
        """Add the sum of a non-null column over the whole group."""
        return self._with(
            name,
            F.sum(column).over(_unbounded_frame(self._inside)),
            F.sum(column),
            lambda summary_window: F.sum(_SUMMARY).over(
                _unbounded_frame(summary_window)
            )
            - F.col(_SUMMARY),
            _add_block_offset,
        )

    def with_previous(self, name: str, column: str) -> SplitWindow:
        """Add the column's last non-null value among the group's preceding rows."""
        return self._with(
            name,
            F.last(column, ignorenulls=True).over(_preceding_frame(self._inside)),
            F.expr(
                f"max_by({column}, struct({', '.join(self.order_by)})) FILTER (WHERE {column} IS NOT NULL)"
            ),
            lambda summary_window: F.last(_SUMMARY, ignorenulls=True).over(
                _preceding_frame(summary_window)
            ),
            F.coalesce,
        )

    def with_next(self, name: str, column: str) -> SplitWindow:
        """Add the next row's value of ``column``, which may be null only in the group's first row."""
        return self._with(
            name,
            F.lead(column).over(self._inside),
            F.expr(f"min_by({column}, struct({', '.join(self.order_by)}))"),
            lambda summary_window: F.lead(_SUMMARY).over(summary_window),
            F.coalesce,
        )

    def where(self, condition: str) -> SplitWindow:
        """Filter the rows. Window columns added afterwards are computed over the filtered rows only."""
        filtered_df = self.rows.where(condition)
        return replace(
            self,
            rows=filtered_df,
            blocks=(
                None
                if self.blocks is None
                else filtered_df.where(f"{_BLOCK} IS NOT NULL")
            ),
        )

    def result(self) -> DataFrame:
        """Return the DataFrame with all window columns added so far."""
        return self.rows.drop(_BLOCK)

    @property
    def _partition(self) -> list[str]:
        return [*self.keys] if self.blocks is None else [*self.keys, _BLOCK]

    @property
    def _inside(self) -> WindowSpec:
        return Window.partitionBy(*self._partition).orderBy(*self.order_by)

    def _with(
        self,
        name: str,
        inside: Column,
        block_summary: Column,
        cross_block_fn: Callable[[WindowSpec], Column],
        combine_fn: Callable[[Column, Column], Column],
    ) -> SplitWindow:
        """Add a column combining the within-block result ``inside`` with ``cross_block_fn`` over the block summaries."""
        df = self.rows.withColumn(name, inside)
        if self.blocks is None:
            return replace(self, rows=df)
        # P range partitions split fewer than 2P hot keys into fewer than 3P blocks, bounding the broadcast size.
        # Joining on a struct is null-safe, so null keys also match their summaries.
        block_key = F.struct(*self._partition)
        summaries_df = self.blocks.groupBy(*self._partition).agg(
            block_summary.alias(_SUMMARY)
        )
        summary_window = Window.partitionBy(*self.keys).orderBy(_BLOCK)
        carried = summaries_df.select(
            block_key.alias("_into"), cross_block_fn(summary_window).alias("_carried")
        )
        joined_df = df.join(F.broadcast(carried), block_key == F.col("_into"), "left")
        combined_df = joined_df.withColumn(
            name, combine_fn(F.col(name), F.col("_carried"))
        )
        return replace(self, rows=combined_df.drop("_into", "_carried"))


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Add the named SQL ``aggregates`` to each row, computed over its whole group.

    Non-skewed groups use a window with a single shuffle. Rows with hot keys avoid the shuffle through
    a broadcast join against the aggregates, which have one row per hot key.
    """

    def with_window_aggregates(subset_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys)
        return subset_df.withColumns(
            {
                name: F.expr(aggregate).over(window)
                for name, aggregate in aggregates.items()
            }
        )

    hot_keys = detect_hot_keys(df, keys)
    if not hot_keys:
        return with_window_aggregates(df)
    # Joining on a struct is null-safe, so null keys also match their group.
    skewed_df = df.where(hot_keys.is_hot()).withColumn("_group", F.struct(*keys))
    aggregates_df = skewed_df.groupBy("_group").agg(
        *(F.expr(aggregate).alias(name) for name, aggregate in aggregates.items())
    )
    return with_window_aggregates(df.where(~hot_keys.is_hot())).unionByName(
        skewed_df.join(F.broadcast(aggregates_df), "_group").drop("_group")
    )


def with_cumulative_counts(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    count_column: str,
    bounded: bool = False,
) -> DataFrame:
    """Add each value's cumulative count (``last_place``) and the ``group_size`` to a per-group histogram.

    Use with ``quantile`` to compute exact quantiles without collecting a group's values. Set ``bounded``
    when the values have bounded cardinality, such as days, so that no group needs to be split.
    """
    window = (
        SplitWindow(histogram_df, keys, [value_column])
        if bounded
        else SplitWindow.over(materialize_if_large(histogram_df), keys, [value_column])
    )
    return (
        window.with_running_sum("last_place", count_column)
        .with_total("group_size", count_column)
        .result()
    )


def quantile(value_column: str, numerator: int, denominator: int) -> Column:
    """Aggregate ``with_cumulative_counts`` output to the value at rank ``ceil(n * numerator / denominator)``."""
    return F.expr(
        f"min({value_column}) FILTER (WHERE last_place * {denominator} >= group_size * {numerator})"
    )


def _split_into_range_blocks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition rows into numbered blocks. The input partition ID breaks ties, so duplicates are split too.

    The result is materialized because Spark resamples range boundaries each time it evaluates the plan.
    """
    partitioned_df = df.withColumn(
        "_origin", F.spark_partition_id()
    ).repartitionByRange(*order_by, "_origin")
    return materialize(
        partitioned_df.drop("_origin").withColumn(_BLOCK, F.spark_partition_id())
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _add_block_offset(inside: Column, carried: Column) -> Column:
    return inside + F.coalesce(carried, F.lit(0))
