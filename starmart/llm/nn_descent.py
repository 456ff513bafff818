"""Nearest neighbour graph construction using NN-descent (Dong, Charikar and Li, 2011).

A neighbour of a neighbour is likely to be a neighbour. Each iteration joins every node's neighbourhood (its
forward and reverse neighbours) with their vectors and scores all pairs of members as candidate edges.
Neighbourhood size is bounded, so an iteration is linear in the number of nodes, and each vector is shuffled
once to each block that needs it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.batches import flatten, sizes_to_group_indices, concat_ranges
from starmart.llm.neighbour_lists import (
    NEIGHBOUR_LIST_SCHEMA,
    top_k_from_edges,
    top_k_from_matrix,
    group_by_block,
    lists_to_edges,
    get_score_threshold,
    vectors_to_matrix,
    merge_neighbour_lists,
    with_block,
)
from starmart.llm.scratch import (
    IterationState,
    compute_partition_count,
    stored,
    storing_only_result,
)
from starmart.operators.joins import shuffle_join

_INITIAL_GROUP_SIZE = 512
_NEIGHBOURHOODS_PER_MATMUL = 128


@storing_only_result
def neighbour_graph(
    nodes: DataFrame, count: int, degree: int, least_gain: float
) -> DataFrame:
    """Build the graph and return each node's ``links``: up to ``degree`` neighbours in each direction.

    ``nodes`` has ``count`` rows, each with a ``node`` id and a unit ``vector``. The descent stops when an iteration
    reduces the total cosine distance of the edges by less than the fraction ``least_gain``.
    """
    distance_sum = F.expr(
        "aggregate(scores, 0D, (total, score) -> total + greatest(1 - score, 0))"
    )
    state = IterationState()
    graph, total_distance = state.next(
        lambda: _build_initial_graph(nodes, count, degree), distance_sum
    )
    while True:
        previous_distance = total_distance
        graph, total_distance = state.next(
            lambda: _run_descent_step(graph, nodes, degree), distance_sum
        )
        if total_distance >= (1 - least_gain) * previous_distance:
            joined = shuffle_join(
                nodes, _build_neighbourhoods(graph, degree), "node", "left"
            )
            return joined.select("node", F.coalesce("links", F.array()).alias("links"))


def _build_initial_graph(nodes: DataFrame, count: int, degree: int) -> DataFrame:
    """Initialize each node with its nearest neighbours from two random groups.

    The groups overlap, so the descent is not confined to a single group.
    """
    num_groups = compute_partition_count(count, _INITIAL_GROUP_SIZE)

    def find_group_neighbours(group: pa.Table) -> pa.Table:
        group = group.sort_by("node")
        members = group["node"].to_numpy()
        vectors = vectors_to_matrix(group["vector"])
        scores = vectors @ vectors.T
        np.fill_diagonal(scores, -np.inf)
        return top_k_from_matrix(members, members, scores, degree)

    group_ids = F.array(
        *(
            F.pmod(F.xxhash64("node", F.lit(seed)), num_groups) + seed * num_groups
            for seed in range(2)
        )
    )
    return merge_neighbour_lists(
        nodes.withColumn("group", F.explode(group_ids))
        .groupBy("group")
        .applyInArrow(find_group_neighbours, NEIGHBOUR_LIST_SCHEMA),
        degree,
    )


def _build_neighbourhoods(graph: DataFrame, degree: int) -> DataFrame:
    """Return each node's forward and reverse ``links``, and the score (``floor``) a new neighbour must exceed."""
    reverse_edges = graph.select(
        "node", F.inline(F.arrays_zip("neighbours", "scores"))
    ).toDF("source", "node", "score")
    # Spark applies this limit within each task first, which avoids skew from nodes with a high in-degree.
    rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("score"), "source")
    )
    top_edges = reverse_edges.withColumn("place", rank).where(F.col("place") <= degree)
    incoming = top_edges.groupBy("node").agg(
        F.sort_array(F.collect_list("source")).alias("incoming")
    )
    return shuffle_join(graph, incoming, "node", "left").select(
        "node",
        F.array_union("neighbours", F.coalesce("incoming", F.array())).alias("links"),
        get_score_threshold(degree),
    )


def _run_descent_step(graph: DataFrame, nodes: DataFrame, degree: int) -> DataFrame:
    neighbourhoods = stored(
        shuffle_join(_build_neighbourhoods(graph, degree), nodes, "node")
    )
    member_keys = (
        with_block(neighbourhoods)
        .select("block", F.explode("links").alias("member"))
        .distinct()
    )
    members = shuffle_join(
        member_keys,
        neighbourhoods.select(F.col("node").alias("member"), "vector", "floor"),
        "member",
    )

    def propose_for_block(block: pa.Table, block_members: pa.Table) -> pa.Table:
        return _propose_neighbours(
            block.sort_by("node"), block_members.sort_by("member"), degree
        )

    cogrouped = group_by_block(neighbourhoods.select("node", "links")).cogroup(
        members.toDF(*members.columns).groupBy("block")
    )
    return merge_neighbour_lists(
        graph.union(cogrouped.applyInArrow(propose_for_block, NEIGHBOUR_LIST_SCHEMA)),
        degree,
    )


def _propose_neighbours(
    neighbourhoods: pa.Table, members: pa.Table, degree: int
) -> pa.Table:
    """Return each member's top candidates that share a neighbourhood with it and exceed its score threshold."""
    ids = members["member"].to_numpy()
    vectors = vectors_to_matrix(members["vector"])
    thresholds = members["floor"].to_numpy()
    links, sizes = flatten(neighbourhoods["links"])
    member_indices = np.full((len(sizes), sizes.max()), -1)
    member_indices[sizes_to_group_indices(sizes), concat_ranges(0, sizes)] = (
        np.searchsorted(ids, links)
    )
    candidates = []
    for batch in np.array_split(
        member_indices,
        compute_partition_count(len(member_indices), _NEIGHBOURHOODS_PER_MATMUL),
    ):
        batch_vectors = vectors[batch]
        scores = batch_vectors @ batch_vectors.transpose(0, 2, 1).copy()
        neighbourhood, row, column = np.unravel_index(
            np.flatnonzero(scores > thresholds[batch][:, :, None]), scores.shape
        )
        src = batch[neighbourhood, row]
        dst = batch[neighbourhood, column]
        is_edge = (src != dst) & (src >= 0) & (dst >= 0)
        candidates.append(
            top_k_from_edges(
                ids[src[is_edge]],
                ids[dst[is_edge]],
                scores[neighbourhood, row, column][is_edge],
                degree,
            )
        )
    return top_k_from_edges(*lists_to_edges(pa.concat_tables(candidates)), degree)
