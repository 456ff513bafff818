"""Streaming upserts of staged addresses into the customer dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starmart.incremental.dimensions import get_latest_members, write_upsert
from starmart.operators.scd import when_newer
from starmart.runtime import materialize
from starmart.sources.store import Store, WrittenTables
from starmart.streaming.sinks import publish_batches
from starmart.tables import DIM_CUSTOMER


def stream_customer_upserts(
    staged: DataFrame, gold: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert each micro-batch into the published dimension. Late-arriving rows never overwrite newer ones."""

    def write_batch(batch_df: DataFrame) -> WrittenTables:
        return write_upsert(
            gold,
            DIM_CUSTOMER,
            materialize(get_latest_members(batch_df, DIM_CUSTOMER)),
            when_newer,
        )

    return publish_batches(staged, gold, "customer_upsert", write_batch, every)
