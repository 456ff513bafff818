"""Exact deduplication using a sharded digest index backed by cuckoo filters.

Each digest is checked against its shard's filter. A miss guarantees that the text is new. Only texts with a
filter hit are grouped by digest and compared in full, so hash collisions cannot affect the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.corpus import prepare_texts
from starmart.llm.cuckoo import KEY_DTYPE, SLOTS_PER_BUCKET, CuckooFilter, DigestCounter
from starmart.llm.scratch import (
    compute_partition_count,
    stored,
    materialize_with_total,
    storing_only_result,
)
from starmart.operators.joins import lookup_join
from starmart.runtime import ship_package, get_shuffle_partitions
from starmart.sources.files import Folder

DIGESTS_PER_SHARD = 1 << 19
_SHARD_SCHEMA = (
    "shard int, filter binary, keys binary, counts binary, repeated array<binary>"
)
_TABLES = ("shards", "digests", "content")


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents with identical text and mark the one with the largest ID in each group as kept.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the text's SHA-256 ``digest`` for every
    document. Texts are compared without truncation or normalization, and null text is treated as empty. Rows
    with a null ID are dropped, duplicate IDs count once (``deduplicate_by_key``), other columns are
    ignored, and empty input produces an empty result.
    """
    return DigestIndex.of(docs).groups()


@dataclass(frozen=True)
class DigestIndex:
    """Immutable index of the current documents in a changing corpus. Updates return a new index.

    ``shards`` has one row per filter, ``digests`` holds each document's digest and ``content`` holds its text.
    """

    shard_count: int
    shards: DataFrame
    digests: DataFrame
    content: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, shard_count: int | None = None) -> DigestIndex:
        """Index ``docs``. Filters resize automatically; set ``shard_count`` if the corpus will grow substantially."""
        spark = docs.sparkSession
        content = prepare_texts(docs)
        digests, doc_count = materialize_with_total(_digests(content))
        shard_count = shard_count or max(
            compute_partition_count(doc_count, DIGESTS_PER_SHARD),
            get_shuffle_partitions(spark),
        )
        shards = _update_shards(
            spark.createDataFrame([], _SHARD_SCHEMA).limit(0),
            shard_count,
            digests,
            DigestCounter.insert,
        )
        return cls(shard_count, shards, digests, content)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> DigestIndex:
        """Load the index that ``save`` wrote to ``folder``."""
        shard_count = Folder(spark, folder).read_json("index.json")["shard_count"]
        return cls(
            shard_count, *(spark.read.parquet(f"{folder}/{table}") for table in _TABLES)
        )

    def save(self, folder: str) -> None:
        """Write the index to a new ``folder``. It cannot be opened until the write completes."""
        for table in _TABLES:
            getattr(self, table).write.parquet(f"{folder}/{table}")
        Folder(self.shards.sparkSession, folder).create_json(
            "index.json", {"shard_count": self.shard_count}
        )

    def insert(self, docs: DataFrame) -> DigestIndex:
        """Upsert ``docs``, replacing the text of any ID that is already indexed."""
        content = prepare_texts(docs)
        digests = stored(_digests(content))
        base_index = self.delete(digests)
        shards = _update_shards(
            base_index.shards, self.shard_count, digests, DigestCounter.insert
        )
        return DigestIndex(
            self.shard_count,
            shards,
            base_index.digests.union(digests),
            base_index.content.union(content),
        )

    def delete(self, docs: DataFrame) -> DigestIndex:
        """Delete the documents whose IDs appear in ``docs``. IDs that are not indexed are ignored."""
        to_delete, delete_count = materialize_with_total(
            self.digests.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        )
        if not delete_count:
            return self
        shards = _update_shards(
            self.shards, self.shard_count, to_delete, DigestCounter.delete
        )
        digests, content = (
            table.join(to_delete, "doc_id", "left_anti")
            for table in (self.digests, self.content)
        )
        return DigestIndex(self.shard_count, shards, digests, content)

    def groups(self) -> DataFrame:
        """Return the duplicate groups of the indexed documents, as described in ``find_exact_duplicates``."""
        keep_id = F.coalesce("keep_id", "doc_id")
        return self.digests.join(self._verified_repeats(), "doc_id", "left").select(
            "doc_id",
            keep_id.alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            (keep_id == F.col("doc_id")).alias("kept"),
            "digest",
        )

    @storing_only_result
    def matches(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``keep_id`` and ``group_size`` for ``docs`` whose text is indexed, without inserting them."""
        ship_package(docs.sparkSession)
        texts = prepare_texts(docs)
        digests = stored(_digests(texts))
        query_digests = (
            digests.select(_assign_shard(self.shard_count), "digest")
            .distinct()
            .groupBy("shard")
        )
        filters = self.shards.select("shard", "filter").groupBy("shard")
        hits = stored(
            query_digests.cogroup(filters).applyInArrow(_probe_filter, "digest binary")
        )
        return _with_duplicate_group(
            _lookup_content(hits, digests, texts),
            _lookup_content(hits, self.digests, self.content),
        )

    @storing_only_result
    def _verified_repeats(self) -> DataFrame:
        hits = self.shards.select(F.explode("repeated").alias("digest"))
        candidates = _lookup_content(hits, self.digests, self.content)
        return _with_duplicate_group(candidates, candidates)


def _digests(content: DataFrame) -> DataFrame:
    return content.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"))


def _assign_shard(shard_count: int) -> Column:
    return F.pmod(F.xxhash64("digest"), shard_count).cast("int").alias("shard")


def _lookup_content(
    hits: DataFrame, digests: DataFrame, content: DataFrame
) -> DataFrame:
    return stored(
        lookup_join(digests, hits, ["digest"], "left_semi").join(content, "doc_id")
    )


def _with_duplicate_group(candidates: DataFrame, indexed_docs: DataFrame) -> DataFrame:
    """Join each candidate to the group of ``indexed_docs`` with the same digest and identical text."""
    groups = indexed_docs.groupBy("digest", F.col("text").alias("live_text")).agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    joined = lookup_join(candidates, groups, ["digest"], "inner")
    return joined.where("text = live_text").select("doc_id", "keep_id", "group_size")


def _update_shards(
    shards: DataFrame, shard_count: int, digests: DataFrame, update_func: Callable
) -> DataFrame:
    """Apply ``update_func`` to each shard with its partition of ``digests`` and return the updated shards."""
    ship_package(shards.sparkSession)

    def update_shard(
        key: tuple, incoming: pa.Table, existing_shard: pa.Table
    ) -> pa.Table:
        counter = (
            _load_digest_counter(existing_shard)
            if existing_shard.num_rows
            else DigestCounter()
        )
        update_func(
            counter, _digests_to_keys(incoming["digest"]), incoming["copies"].to_numpy()
        )
        arrays = {
            "filter": counter.filter.table,
            "keys": counter.keys,
            "counts": counter.counts,
        }
        duplicate_digests = pa.array(
            [counter.keys[counter.counts > 1].view("V32").tolist()],
            pa.list_(pa.binary()),
        )
        serialized = {name: [array.tobytes()] for name, array in arrays.items()}
        return pa.table(
            {
                "shard": pa.array(key, pa.int32()),
                **serialized,
                "repeated": duplicate_digests,
            }
        )

    sharded = digests.select(_assign_shard(shard_count), "digest")
    digest_counts = sharded.mapInArrow(
        _count_digests_per_batch, "shard int, digest binary, copies long"
    )
    return stored(
        digest_counts.groupBy("shard")
        .cogroup(shards.groupBy("shard"))
        .applyInArrow(update_shard, _SHARD_SCHEMA)
    )


def _count_digests_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate digest counts so that a heavily duplicated text shuffles only one row per batch to its shard."""
    for batch in batches:
        digest_counts = (
            pa.table(batch)
            .group_by(["shard", "digest"], use_threads=False)
            .aggregate([([], "count_all")])
        )
        yield from digest_counts.rename_columns({"count_all": "copies"}).to_batches()


def _probe_filter(asked: pa.Table, shard: pa.Table) -> pa.Table:
    cuckoo_filter = _load_filter(shard) if shard.num_rows else CuckooFilter()
    return asked.select(["digest"]).filter(
        cuckoo_filter.contains(_digests_to_keys(asked["digest"]))
    )


def _digests_to_keys(digests: pa.ChunkedArray) -> np.ndarray:
    return np.array(digests.to_pylist(), KEY_DTYPE)


def _load_filter(shard: pa.Table) -> CuckooFilter:
    return CuckooFilter(
        _deserialize_array(shard, "filter", np.uint16).reshape(-1, SLOTS_PER_BUCKET)
    )


def _load_digest_counter(shard: pa.Table) -> DigestCounter:
    return DigestCounter(
        _load_filter(shard),
        _deserialize_array(shard, "keys", KEY_DTYPE),
        _deserialize_array(shard, "counts", np.int64),
    )


def _deserialize_array(shard: pa.Table, column: str, dtype) -> np.ndarray:
    return np.frombuffer(shard[column][0].as_py(), dtype).copy()
