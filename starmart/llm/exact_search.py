"""Tiled brute-force nearest neighbour search, with one matrix multiplication per (query block, node block) pair."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from starmart.llm.neighbour_lists import (
    NEIGHBOUR_LIST_SCHEMA,
    top_k_from_edges,
    top_k_from_matrix,
    vectors_to_matrix,
    with_block,
)


def exact_search(
    queries: DataFrame,
    num_query_blocks: int,
    nodes: DataFrame,
    num_node_blocks: int,
    k: int,
) -> DataFrame:
    """Return each query's top ``k`` ``neighbours`` by descending score. Both inputs need ``node`` and ``vector``."""

    def search_tile(query_block: pa.Table, node_block: pa.Table) -> pa.Table:
        if not (query_block.num_rows and node_block.num_rows):
            return top_k_from_edges(
                np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32), k
            )
        query_block = query_block.sort_by("node")
        node_block = node_block.sort_by("node")
        scores = (
            vectors_to_matrix(query_block["vector"])
            @ vectors_to_matrix(node_block["vector"]).T
        )
        return top_k_from_matrix(
            query_block["node"].to_numpy(), node_block["node"].to_numpy(), scores, k
        )

    tiles = _group_by_tile(queries, "row", "column", num_node_blocks).cogroup(
        _group_by_tile(nodes, "column", "row", num_query_blocks)
    )
    candidates = tiles.applyInArrow(search_tile, NEIGHBOUR_LIST_SCHEMA).select(
        "node", F.inline(F.arrays_zip("neighbours", "scores"))
    )
    # Spark applies this rank limit before the shuffle, so no single task receives all of a query's candidates.
    rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("score"), "neighbour")
    )
    top_k = (
        candidates.toDF("node", "neighbour", "score")
        .withColumn("place", rank)
        .where(F.col("place") <= k)
    )
    sorted_neighbours = F.sort_array(F.collect_list(F.struct("place", "neighbour")))
    return top_k.groupBy("node").agg(sorted_neighbours["neighbour"].alias("neighbours"))


def _group_by_tile(
    vectors: DataFrame, block_axis: str, replica_axis: str, num_replicas: int
) -> GroupedData:
    """Group ``vectors`` by tile, using their block as ``block_axis`` and replicating them along ``replica_axis``."""
    replica_index = F.explode(
        F.sequence(F.lit(0).cast("bigint"), F.lit(num_replicas - 1))
    ).alias(replica_axis)
    return (
        with_block(vectors)
        .select("node", "vector", F.col("block").alias(block_axis), replica_index)
        .groupBy("row", "column")
    )
