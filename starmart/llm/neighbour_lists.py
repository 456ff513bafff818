"""Scored neighbour lists, the format exchanged between graph index tasks.

A node id encodes the block in its high bits and the offset within that block in its low bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from starmart.llm.batches import flatten, list_array, concat_ranges, find_runs

BLOCK_OFFSET_BITS = 24
NEIGHBOUR_LIST_SCHEMA = "node long, neighbours array<long>, scores array<float>"


def with_block(df: DataFrame) -> DataFrame:
    """Add a ``block`` column derived from each row's ``node`` id."""
    return df.withColumn("block", F.shiftright("node", BLOCK_OFFSET_BITS))


def group_by_block(df: DataFrame) -> GroupedData:
    """Group rows by the block of their ``node`` id."""
    return with_block(df).groupBy("block")


def get_score_threshold(k: int) -> Column:
    """Return the ``floor`` column: the score a candidate must exceed to enter a top-``k`` list.

    Until the list is full, the threshold is lower than any cosine similarity.
    """
    return F.coalesce(F.get("scores", k - 1), F.lit(-2)).cast("float").alias("floor")


def vectors_to_matrix(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Deserialize a non-empty array of binary float32 vectors into a matrix with one row per vector."""
    return np.frombuffer(b"".join(vectors.to_pylist()), np.float32).reshape(
        len(vectors), -1
    )


def lists_to_edges(
    neighbour_lists: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten neighbour lists into parallel arrays of nodes, neighbours and scores."""
    (neighbours, sizes), (scores, _) = flatten(neighbour_lists["neighbours"]), flatten(
        neighbour_lists["scores"]
    )
    return np.repeat(neighbour_lists["node"].to_numpy(), sizes), neighbours, scores


def top_k_from_edges(
    nodes: np.ndarray, neighbours: np.ndarray, scores: np.ndarray, k: int
) -> pa.Table:
    """Return the top ``k`` distinct neighbours of each node in an edge list, ordered by descending score."""
    node_keys = _dictionary_encode(nodes) << 32
    edge_keys = node_keys | _dictionary_encode(neighbours)
    order = np.argsort(edge_keys)
    order = order[find_runs(edge_keys[order])[0]]
    distances = ((1 - scores[order].astype(float)).clip(0, 2) * 2**30).astype(np.int64)
    order = order[np.argsort(node_keys[order] | distances)]
    starts, sizes = find_runs(node_keys[order])
    sizes = sizes.clip(max=k)
    top_indices = order[concat_ranges(starts, sizes)]
    columns = [
        nodes[order[starts]],
        list_array(neighbours[top_indices], sizes),
        list_array(scores[top_indices], sizes),
    ]
    return pa.table(columns, ["node", "neighbours", "scores"])


def top_k_from_matrix(
    nodes: np.ndarray, neighbours: np.ndarray, scores: np.ndarray, k: int
) -> pa.Table:
    """Apply ``top_k_from_edges`` to a node-by-neighbour score matrix, where ``-inf`` means no edge."""
    k = min(k, len(neighbours))
    columns = np.argpartition(-scores, k - 1, axis=1)[:, :k].ravel()
    rows = np.repeat(np.arange(len(nodes)), k)
    is_edge = np.isfinite(scores[rows, columns])
    rows, columns = rows[is_edge], columns[is_edge]
    return top_k_from_edges(nodes[rows], neighbours[columns], scores[rows, columns], k)


def merge_neighbour_lists(neighbour_lists: DataFrame, k: int) -> DataFrame:
    """Merge each node's neighbour lists into a single top-``k`` list."""
    return group_by_block(neighbour_lists).applyInArrow(
        lambda block: top_k_from_edges(*lists_to_edges(block), k), NEIGHBOUR_LIST_SCHEMA
    )


def _dictionary_encode(values: np.ndarray) -> np.ndarray:
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)
