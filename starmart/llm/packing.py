"""Packing of tokenized documents into training sequences using best-fit vector bin packing.

A sequence has three capacity limits: token count, document piece count and attention cost. Attention cost is
the sum of the squared piece lengths, assuming attention does not cross piece boundaries.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from starmart.llm.batches import (
    flatten,
    map_text_batches,
    sizes_to_offsets,
    sizes_to_group_indices,
    concat_ranges,
)
from starmart.llm.corpus import prepare_texts
from starmart.llm.scratch import compute_partition_count, materialize_with_total
from starmart.llm.tokens import TextEncoder, get_vocabulary_path
from starmart.llm.word_cache import CACHED_SLICE_BYTES
from starmart.runtime import ship_package

PIECES_PER_GROUP = 8192
_PLACEMENT_COLUMNS = ("sequence_id", "offset")


@dataclass(frozen=True)
class VectorBestFit:
    """Sequence capacity limits and the heuristic for choosing among the sequences that can fit a piece.

    ``pieces`` and ``attention`` default to the maximum that ``tokens`` allows. Capacities are normalized to 1 and
    weighted by ``weights``. The "norm" rule minimizes the residual capacity, and the "dot" rule maximizes the
    dot product of the residual capacity and the piece's demand (Panigrahy et al., 2011).
    """

    tokens: int = 4096
    pieces: int | None = None
    attention: int | None = None
    rule: Literal["norm", "dot"] = "norm"
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)

    def __post_init__(self):
        if self.rule not in ("norm", "dot") or self.capacity.min() < 1:
            raise ValueError(
                "The rule must be 'norm' or 'dot', and every capacity at least 1"
            )

    @property
    def capacity(self) -> np.ndarray:
        max_pieces = self.tokens if self.pieces is None else self.pieces
        max_attention = self.tokens**2 if self.attention is None else self.attention
        return np.array([self.tokens, max_pieces, max_attention], np.int64)

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(self.capacity[2]))

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pack the pieces in input order and return the sequence index and token offset of each."""
        capacity = self.capacity
        demands = np.column_stack([lengths, np.ones_like(lengths), lengths**2])
        if (demands > capacity).any():
            raise ValueError(
                f"A piece of {lengths.max()} tokens fits no sequence; cut the documents shorter"
            )
        scale = np.array(self.weights) / capacity.astype(float) ** 2
        residuals = np.tile(capacity[:, None], len(lengths))
        sequence_ids = np.empty_like(lengths)
        offsets = np.empty_like(lengths)
        num_open = 0
        for piece, demand in enumerate(demands):
            candidates = np.flatnonzero(
                (residuals[:, :num_open] >= demand[:, None]).all(axis=0)
            )
            if not len(candidates):
                chosen, num_open = num_open, num_open + 1
            elif self.rule == "norm":
                chosen = candidates[
                    (
                        scale
                        @ (residuals[:, candidates] - demand[:, None]).astype(float)
                        ** 2
                    ).argmin()
                ]
            else:
                chosen = candidates[
                    ((scale * demand) @ residuals[:, candidates]).argmax()
                ]
            sequence_ids[piece], offsets[piece] = (
                chosen,
                self.tokens - residuals[0, chosen],
            )
            residuals[:, chosen] -= demand
        return sequence_ids, offsets


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    eos_id: int = 1,
    packer: VectorBestFit = VectorBestFit(),
) -> DataFrame:
    """``pack_pieces`` of the ``token_pieces`` of ``docs``, by default under the vocabulary ``word_bpe_49k.json``."""
    path = tokenizer_path or get_vocabulary_path("word_bpe_49k.json")
    # Each token covers at least one byte, so groups can be sized from byte lengths without tokenizing first.
    text_bytes = F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0))
    max_pieces = (
        docs.agg(F.sum(F.ceil((text_bytes + 1) / packer.longest_piece))).first()[0] or 0
    )
    return pack_pieces(
        tokenize_into_pieces(docs, path, eos_id, packer.longest_piece),
        packer,
        expected=max_pieces,
    )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, eos_id: int, max_length: int = 4096
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split the result every ``max_length`` tokens.

    Returns ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and the ``ids`` as little-endian 32-bit integers.
    A null or empty text produces one piece containing only ``eos_id``. Rows with a null id are dropped, rows are
    deduplicated by id (``deduplicate_by_key``), other columns are ignored, and empty input returns no pieces.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(TextEncoder(tokenizer_path))

    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, sizes = flatten(encoder.value.encode(batch["text"]))
        ids = np.insert(ids, np.cumsum(sizes), eos_id).astype("<u4")
        sizes = sizes + 1
        piece_counts = -(-sizes // max_length)
        doc_indices = sizes_to_group_indices(piece_counts)
        piece_indices = concat_ranges(0, piece_counts)
        lengths = np.minimum(
            sizes[doc_indices] - piece_indices * max_length, max_length
        )
        buffers = [
            None,
            pa.py_buffer((sizes_to_offsets(lengths) * ids.itemsize).astype(np.int32)),
            pa.py_buffer(ids),
        ]
        binary_ids = pa.Array.from_buffers(pa.binary(), len(lengths), buffers)
        columns = [
            batch["doc_id"].take(doc_indices),
            piece_indices.astype(np.int32),
            piece_indices * max_length,
            lengths,
            binary_ids,
        ]
        return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_text_batches(
        prepare_texts(docs), tokenize_batch, schema, CACHED_SLICE_BYTES
    )


def pack_pieces(
    pieces: DataFrame,
    packer: VectorBestFit = VectorBestFit(),
    pieces_per_group: int = PIECES_PER_GROUP,
    expected: int | None = None,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, replacing any existing columns with those names.

    ``pieces`` is the output of ``tokenize_into_pieces``. A single shuffle hash-partitions it into groups of about
    ``pieces_per_group``, so each group is representative of the corpus and leaves about one sequence partly filled.
    Each group is packed longest first with ties broken by id, which makes the result independent of the input
    partitioning, and is emitted in sequence order. If the ``expected`` piece count is not given, the pieces are
    materialized and counted first.
    """
    ship_package(pieces.sparkSession)
    pieces = pieces.drop(*_PLACEMENT_COLUMNS)
    if expected is None:
        pieces, expected = materialize_with_total(pieces)
    num_groups = compute_partition_count(expected, pieces_per_group)

    def pack_group(key: tuple, group: pa.Table) -> pa.Table:
        order = pc.sort_indices(
            group,
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")],
        )
        sequence_ids, offsets = packer.place(group["length"].take(order).to_numpy())
        by_sequence = np.argsort(sequence_ids, kind="stable")
        placements = (
            sequence_ids[by_sequence] * num_groups + key[0].as_py(),
            offsets[by_sequence],
        )
        return pa.table(
            [*group.take(order.take(by_sequence)).columns, *placements],
            [*group.column_names, *_PLACEMENT_COLUMNS],
        )

    schema = StructType(
        [
            *pieces.schema.toNullable(),
            *(StructField(name, LongType()) for name in _PLACEMENT_COLUMNS),
        ]
    )
    return pieces.groupBy(
        F.pmod(F.xxhash64("doc_id", "piece"), num_groups)
    ).applyInArrow(pack_group, schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate the output of ``pack_pieces`` into one row per sequence.

    Each row has the concatenated ``ids``, and the ``doc_ids`` and ``offsets`` of its pieces.
    """
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
