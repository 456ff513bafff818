"""Streaming deduplication over unbounded history.

A streaming ``dropDuplicates`` shuffles every duplicate of a row to one task. These functions use map-side
partial aggregation to avoid that skew, so a row that makes up a third of a batch costs no more than any
other. They require the update output mode, which ``publish_batches`` uses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_updated_groups(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the groups updated by each micro-batch, with their running ``aggregates`` and an ``is_new`` flag.

    In a stream, ``current_timestamp`` is the batch timestamp, which Spark checkpoints and reuses on replay.
    Timestamps are only compared for equality, so it is safe for the clock to move backwards.
    """
    timestamped_df = stream.withColumn("_batch", F.current_timestamp())
    return timestamped_df.groupBy(*keys).agg(
        *aggregates, F.expr("min(_batch) = max(_batch) AS is_new")
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears."""
    return (
        aggregate_updated_groups(stream, stream.columns).where("is_new").drop("is_new")
    )
