"""Substring deduplication: remove long passages that already occur in an earlier document.

Recompression assigns each sliding window of words an anchor, a high-level symbol shared by all identical windows.
Only anchors are compared across the corpus. Windows whose anchor occurs in multiple documents become candidates,
and each is verified against the other windows with that anchor using a 64-bit fingerprint of all its words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import (
    flatten,
    list_array,
    map_text_batches,
    sizes_to_offsets,
    sizes_to_group_indices,
    concat_ranges,
    find_runs,
    struct_array,
    make_text_udf,
)
from starmart.llm.corpus import deduplicate_by_key, join_document_results
from starmart.llm.recompression import find_window_anchors
from starmart.llm.scratch import (
    compute_partition_count,
    stored,
    materialize_with_total,
    storing_only_result,
)
from starmart.llm.words import (
    from_utf8_bytes,
    mix64,
    fingerprint_sequences,
    to_utf8_bytes,
    fingerprint_words,
    find_word_starts,
)
from starmart.operators.joins import lookup_join
from starmart.runtime import get_shuffle_partitions

WINDOWS_PER_SHARD = 1 << 19

# To limit skew, an anchor with more than 1 / _PIECES_PER_SHARD of a shard's windows is salted by fingerprint.
_PIECES_PER_SHARD = 8
_CACHE_FRIENDLY_SLICE_BYTES = 1 << 18


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    windows_per_shard: int = WINDOWS_PER_SHARD,
    counts: bool = True,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Duplicates are detected on the original input, so text repeated only within one document is kept. Each removed
    word is dropped with its trailing whitespace; all other text is unchanged, and null text stays null. Returns the
    columns of ``docs`` with the remaining text in ``text``. If ``counts`` is set, adds or overwrites ``n_words`` and
    ``n_removed``. Texts may have any length. Rows with a null id are dropped, rows are deduplicated by id
    (``deduplicate_by_key``), and empty input gives an empty result.
    """
    docs = deduplicate_by_key(docs.withColumn("text", F.col("text").cast("string")))
    spans = _find_repeated_spans(
        docs.select(F.col("doc_id").cast("bigint"), "text"), window, windows_per_shard
    )
    remove_spans_udf = make_text_udf(
        _remove_spans, "text string, n_words long, n_removed long"
    )
    cleaned = join_document_results(docs, spans).select(
        "doc", remove_spans_udf("doc.text", "starts", "ends").alias("cut")
    )
    doc = F.col("doc").withField("text", F.coalesce("cut.text", "doc.text"))
    for name in ("n_words", "n_removed") if counts else ():
        doc = doc.withField(name, F.col("cut")[name])
    return cleaned.select(doc.alias("doc")).select("doc.*")


@storing_only_result
def _find_repeated_spans(
    texts: DataFrame, window: int, windows_per_shard: int
) -> DataFrame:
    """Return the ``starts`` and ``ends`` of the word ranges covered by duplicate windows, per affected document."""
    schema = "doc_id long, anchor long, start int, windows int"
    anchors = stored(
        map_text_batches(
            texts,
            lambda batch: _group_windows_by_anchor(batch, window),
            schema,
            _CACHE_FRIENDLY_SLICE_BYTES,
        )
    )
    anchor_stats = anchors.groupBy("anchor").agg(
        F.expr("min(doc_id) < max(doc_id) AS shared"), F.sum("windows").alias("load")
    )
    shared_anchors, num_candidates = materialize_with_total(
        anchor_stats.where("shared").drop("shared"), F.col("load")
    )
    num_shards = max(
        compute_partition_count(num_candidates, windows_per_shard),
        4 * get_shuffle_partitions(texts.sparkSession),
    )
    num_salts = F.ceil(
        F.col("load")
        / compute_partition_count(num_candidates, num_shards * _PIECES_PER_SHARD)
    ).alias("pieces")

    anchor_runs = F.collect_list(
        F.struct("anchor", "start", "windows", num_salts)
    ).alias("stretches")
    candidates = (
        lookup_join(anchors, shared_anchors, ["anchor"], "inner")
        .groupBy("doc_id")
        .agg(anchor_runs)
    )
    schema = "shard long, doc_id long, settled boolean, starts array<int>, fingerprints array<long>"
    # A window's shard depends on the preceding rows, so sort them to keep the assignment deterministic on task retry.
    sorted_docs = texts.join(stored(candidates), "doc_id").sortWithinPartitions(
        "doc_id"
    )
    cache = _RecentDuplicateCache()
    sharded_windows = map_text_batches(
        sorted_docs,
        lambda batch: _shard_candidate_windows(batch, window, num_shards, cache),
        schema,
    )

    def verify_shard(shard: pa.Table) -> pa.Table:
        return _find_shard_duplicate_spans(shard, window)

    spans = sharded_windows.groupBy("shard").applyInArrow(
        verify_shard, "doc_id long, start int, end int"
    )
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    return spans_by_doc.select(
        "doc_id", F.col("spans.start").alias("starts"), F.col("spans.end").alias("ends")
    )


def _group_windows_by_anchor(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Return one row per run of consecutive windows with the same anchor."""
    word_hashes, word_counts = fingerprint_words(batch["text"])
    window_counts = np.maximum(word_counts - window + 1, 0)
    doc_offsets = sizes_to_offsets(word_counts)[:-1]
    doc_indices = sizes_to_group_indices(window_counts)
    positions = concat_ranges(doc_offsets, window_counts)
    anchors = find_window_anchors(word_hashes, window)[positions].view(np.int64)
    run_starts, run_lengths = find_runs(doc_indices, anchors)
    starts = positions[run_starts] - doc_offsets[doc_indices[run_starts]]
    columns = [
        batch["doc_id"].take(doc_indices[run_starts]),
        anchors[run_starts],
        starts.astype(np.int32),
        run_lengths.astype(np.int32),
    ]
    return pa.record_batch(columns, ["doc_id", "anchor", "start", "windows"])


class _RecentDuplicateCache:
    """Per-task cache of the latest batch's duplicate windows and the smallest document id seen for each."""

    def __init__(self):
        self._fingerprints = np.zeros(0, np.uint64)
        self._doc_ids = np.zeros(0, np.int64)

    def settle(self, fingerprints: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the batch's windows known to occur in an earlier document, and update the cache."""
        combined = np.append(fingerprints, self._fingerprints), np.append(
            doc_ids, self._doc_ids
        )
        min_doc_ids = _min_doc_id_by_fingerprint(*combined)[: len(doc_ids)]
        is_duplicate = min_doc_ids < doc_ids
        self._fingerprints, first_indices = np.unique(
            fingerprints[is_duplicate], return_index=True
        )
        self._doc_ids = min_doc_ids[is_duplicate][first_indices]
        return is_duplicate


def _shard_candidate_windows(
    batch: pa.RecordBatch, window: int, num_shards: int, cache: _RecentDuplicateCache
) -> pa.RecordBatch:
    """Fingerprint the candidate windows and group them into rows by document and shard.

    A window that the task recently saw in an earlier document is marked as a duplicate (``settled``) and sharded by
    document id. This limits skew: a passage shared by many documents reaches its shard only about once per task.
    """
    word_hashes, word_counts = fingerprint_words(batch["text"])
    anchors, run_starts, sizes, num_salts = (
        field.to_numpy() for field in batch["stretches"].flatten().flatten()
    )
    doc_indices = np.repeat(
        pc.list_parent_indices(batch["stretches"]).to_numpy(), sizes
    )
    doc_ids = batch["doc_id"].to_numpy()[doc_indices]
    starts = concat_ranges(run_starts, sizes)
    anchors, num_salts = (
        np.repeat(column, sizes).view(np.uint64) for column in (anchors, num_salts)
    )
    fingerprints = (
        fingerprint_sequences(
            word_hashes, sizes_to_offsets(word_counts)[doc_indices] + starts, window
        )
        ^ anchors
    )

    is_known_duplicate = cache.settle(fingerprints, doc_ids)
    shard_keys = np.where(
        is_known_duplicate, doc_ids.view(np.uint64), anchors + fingerprints % num_salts
    )
    shard_ids = (mix64(shard_keys) % num_shards).astype(np.int64)
    order = np.lexsort((shard_ids, is_known_duplicate, doc_indices))
    group_starts, sizes = find_runs(
        shard_ids[order], is_known_duplicate[order], doc_indices[order]
    )
    return pa.record_batch(
        {
            "shard": shard_ids[order[group_starts]],
            "doc_id": doc_ids[order[group_starts]],
            "settled": is_known_duplicate[order[group_starts]],
            "starts": list_array(starts[order].astype(np.int32), sizes),
            "fingerprints": list_array(
                np.where(is_known_duplicate, 0, fingerprints.view(np.int64))[order],
                sizes,
            ),
        }
    )


def _find_shard_duplicate_spans(shard: pa.Table, window: int) -> pa.Table:
    """Return the word ranges covered by a shard's duplicate windows."""
    (starts, sizes), (fingerprints, _) = flatten(shard["starts"]), flatten(
        shard["fingerprints"]
    )
    doc_ids, is_duplicate = (
        np.repeat(shard[name].to_numpy(), sizes) for name in ("doc_id", "settled")
    )
    unverified = np.flatnonzero(~is_duplicate)
    is_duplicate[unverified] = (
        _min_doc_id_by_fingerprint(fingerprints[unverified], doc_ids[unverified])
        < doc_ids[unverified]
    )
    doc_ids = doc_ids[is_duplicate]
    starts = starts[is_duplicate]
    run_starts, sizes = find_runs(doc_ids, starts - np.arange(len(starts)))
    return pa.table(
        {
            "doc_id": doc_ids[run_starts],
            "start": starts[run_starts],
            "end": starts[run_starts + sizes - 1] + window,
        }
    )


def _min_doc_id_by_fingerprint(
    fingerprints: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """For each window, return the smallest document id among the windows with the same fingerprint."""
    group_ids = pa.array(fingerprints).dictionary_encode().indices.to_numpy()
    min_doc_ids = np.full(len(group_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return min_doc_ids[group_ids]


def _remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.StructArray:
    """Return each text with its spans removed (null if unchanged), plus its total and removed word counts."""
    data, offsets = to_utf8_bytes(texts)
    word_starts = find_word_starts(data, offsets)
    first_word_indices = np.searchsorted(word_starts, offsets)
    (starts, span_counts), (ends, _) = flatten(starts), flatten(ends)
    start_counts, end_counts = (
        np.bincount(
            first_word_indices[sizes_to_group_indices(span_counts)] + bounds,
            minlength=len(word_starts) + 1,
        )
        for bounds in (starts, ends)
    )
    removed_indices = np.flatnonzero(np.cumsum(start_counts - end_counts))
    doc_indices = np.searchsorted(first_word_indices, removed_indices, side="right") - 1
    byte_lengths = (
        np.minimum(
            np.append(word_starts, len(data))[removed_indices + 1],
            offsets[doc_indices + 1],
        )
        - word_starts[removed_indices]
    )
    n_removed = np.bincount(doc_indices, minlength=len(texts))
    cleaned_offsets = (
        offsets - sizes_to_offsets(byte_lengths)[sizes_to_offsets(n_removed)]
    )
    cleaned_texts = from_utf8_bytes(
        np.delete(data, concat_ranges(word_starts[removed_indices], byte_lengths)),
        cleaned_offsets,
    )
    return struct_array(
        text=pc.if_else(n_removed > 0, cleaned_texts, None),
        n_words=np.diff(first_word_indices),
        n_removed=n_removed,
    )
