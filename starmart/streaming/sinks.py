"""Streaming sinks with exactly-once semantics across failures and restarts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart.runtime import scratch_scope
from starmart.sources.files import Folder
from starmart.sources.store import Store, WrittenTables
from starmart.sources.stored_table import StoredTable

# State grows with the number of keys, so keep it on disk in RocksDB and use changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def publish_batches(
    stream_df: DataFrame,
    store: Store,
    job_name: str,
    write_batch: Callable[[DataFrame], WrittenTables],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that publishes the tables from ``write_batch`` as one atomic release per micro-batch.

    The release records the batch ID, so a batch replayed after a restart is not applied twice.
    ``trigger_interval`` is a duration such as ``"5 minutes"``; if omitted, the query processes the
    available data and stops.
    """
    batch_id_key = f"{job_name}_batch"
    checkpoint_dir = f"_checkpoints/{job_name}"
    if batch_id_key in store.release().notes and not Folder(
        store.spark, store.root
    ).exists(checkpoint_dir):
        raise RuntimeError(
            f"{store.root}/{checkpoint_dir} is gone, so new batches would pass for replays."
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.release().notes.get(batch_id_key, -1):
            # A replayed batch must still be executed so that Spark commits its state.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope():
            store.publish(write_batch(batch_df), {batch_id_key: batch_id})

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    triggered_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with _use_rocksdb_state_store(store.spark):
        return triggered_writer.option(
            "checkpointLocation", f"{store.root}/{checkpoint_dir}"
        ).start()


def append_to_tables(
    store: Store,
    new_data: WrittenTables,
    compact: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> WrittenTables:
    """Return the published tables with ``new_data`` appended, ready to publish.

    ``compact`` is passed to ``merge_folders``.
    """
    published_tables = store.release().tables
    return {
        name: store.merge_folders(
            name,
            published_tables.get(name, StoredTable(table.schema)).extended(table),
            compact,
        )
        for name, table in new_data.items()
    }


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any unset state store settings. A query retains the settings it was started with."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
