"""Greedy beam search over a distributed nearest-neighbour graph, for all queries at once.

Each query keeps a beam of the best nodes seen so far. Each iteration joins its best unvisited nodes to their
adjacency lists, routes the query to the blocks that hold those nodes' vectors, and merges in candidates that beat
the beam's lowest score. Queries use the same ID scheme as nodes, so they are also partitioned into blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import flatten, list_array, sizes_to_group_indices, find_runs
from starmart.llm.neighbour_lists import (
    NEIGHBOUR_LIST_SCHEMA,
    BLOCK_OFFSET_BITS,
    top_k_from_edges,
    group_by_block,
    lists_to_edges,
    get_score_threshold,
    vectors_to_matrix,
    with_block,
)
from starmart.llm.scratch import IterationState, compute_partition_count
from starmart.operators.joins import shuffle_join

_BEAM_SCHEMA = (
    f"{NEIGHBOUR_LIST_SCHEMA}, vector binary, visited array<long>, frontier array<long>"
)
_SCORES_PER_MATMUL = 1 << 14
_VISITS_PER_REPLICA = 4096

# A query has converged once it has visited the top half of its beam; the rest is explored along the way.
_CONVERGED_FRACTION = 0.5


def beam_search(
    queries: DataFrame,
    nodes: DataFrame,
    num_blocks: int,
    graph: DataFrame,
    beam_width: int,
) -> DataFrame:
    """Return the ``neighbours`` found for each query (``node``, ``vector``, initial ``frontier``), best first.

    ``nodes`` is partitioned into ``num_blocks`` blocks. Entry nodes missing from the graph are skipped.
    """
    element_types = {"neighbours": "long", "scores": "float", "visited": "long"}
    empty_arrays = {
        name: F.array().cast(f"array<{dtype}>") for name, dtype in element_types.items()
    }
    state = IterationState()
    beams, frontier_size = state.next(
        lambda: queries.withColumns(empty_arrays), F.size("frontier")
    )
    while frontier_size:
        num_replicas = compute_partition_count(
            frontier_size, num_blocks * _VISITS_PER_REPLICA
        )
        beams, frontier_size = state.next(
            lambda: _expand_frontier(beams, nodes, num_replicas, graph, beam_width),
            F.size("frontier"),
        )
    return beams.select("node", "neighbours")


def _expand_frontier(
    beams: DataFrame,
    nodes: DataFrame,
    num_replicas: int,
    graph: DataFrame,
    beam_width: int,
) -> DataFrame:
    """Run one search iteration, salting each block's requests across ``num_replicas`` copies of its vectors."""
    frontier = beams.select(
        F.col("node").alias("query"), F.explode("frontier").alias("node")
    )
    candidate_nodes = F.flatten(
        F.collect_list(F.array_append("links", F.col("node")))
    ).alias("nodes")
    candidates = (
        shuffle_join(frontier, graph, "node").groupBy("query").agg(candidate_nodes)
    )
    query_candidates = shuffle_join(
        beams.select(
            F.col("node").alias("query"), "vector", get_score_threshold(beam_width)
        ),
        candidates,
        "query",
    )
    requests = query_candidates.mapInArrow(
        _build_block_requests,
        "query long, vector binary, floor float, block long, nodes array<long>",
    )

    def score_block(block_requests: pa.Table, block: pa.Table) -> pa.Table:
        return _score_requested_nodes(block_requests, block.sort_by("node"), beam_width)

    def update_beams(block_beams: pa.Table, block_candidates: pa.Table) -> pa.Table:
        return _advance_beams(block_beams.sort_by("node"), block_candidates, beam_width)

    grouped_requests = requests.withColumn(
        "lane", F.pmod(F.hash("query"), num_replicas)
    ).groupBy("block", "lane")
    replicated_nodes = with_block(nodes).withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    )
    scored_candidates = grouped_requests.cogroup(
        replicated_nodes.groupBy("block", "lane")
    ).applyInArrow(score_block, NEIGHBOUR_LIST_SCHEMA)
    return (
        group_by_block(beams.toDF(*beams.columns))
        .cogroup(group_by_block(scored_candidates))
        .applyInArrow(update_beams, _BEAM_SCHEMA)
    )


def _build_block_requests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each query's candidate nodes and yield one row per query and block."""
    for batch in batches:
        for row, candidates in enumerate(batch["nodes"]):
            nodes = np.sort(candidates.values.unique())
            run_starts, sizes = find_runs(nodes >> BLOCK_OFFSET_BITS)
            requests = batch.drop_columns("nodes").take(np.full(len(run_starts), row))
            requests = requests.append_column(
                "block", pa.array(nodes[run_starts] >> BLOCK_OFFSET_BITS)
            )
            yield requests.append_column("nodes", list_array(nodes, sizes))


def _score_requested_nodes(
    requests: pa.Table, block: pa.Table, beam_width: int
) -> pa.Table:
    """Return each query's top requested nodes in this block that score above its ``floor`` threshold."""
    nodes, sizes = flatten(requests["nodes"])
    rows = sizes_to_group_indices(sizes)
    scores = np.zeros(len(nodes), np.float32)
    if len(nodes):
        vectors = vectors_to_matrix(block["vector"])
        queries = vectors_to_matrix(requests["vector"])
        for chunk in np.array_split(
            np.arange(len(nodes)),
            compute_partition_count(len(nodes), _SCORES_PER_MATMUL),
        ):
            scores[chunk] = np.einsum(
                "ij,ij->i",
                vectors[nodes[chunk] % (1 << BLOCK_OFFSET_BITS)],
                queries[rows[chunk]],
            )
    above_threshold = scores > requests["floor"].to_numpy()[rows]
    return top_k_from_edges(
        requests["query"].to_numpy()[rows[above_threshold]],
        nodes[above_threshold],
        scores[above_threshold],
        beam_width,
    )


def _advance_beams(
    beams: pa.Table, scored_candidates: pa.Table, beam_width: int
) -> pa.Table:
    """Merge the scored candidates into the beams and compute each beam's next frontier."""
    merged = top_k_from_edges(
        *map(
            np.concatenate,
            zip(lists_to_edges(beams), lists_to_edges(scored_candidates)),
        ),
        beam_width,
    ).sort_by("node")
    beams = beams.filter(np.isin(beams["node"], merged["node"]))
    frontier_limit = max(1, int(beam_width * _CONVERGED_FRACTION))
    visited = []
    frontiers = []
    columns = (merged["neighbours"], beams["visited"], beams["frontier"])
    for neighbours, prev_visited, prev_frontier in zip(
        *(column.to_numpy() for column in columns)
    ):
        is_visited = np.isin(neighbours, np.concatenate([prev_visited, prev_frontier]))
        visited.append(neighbours[is_visited])
        frontiers.append(
            neighbours[:0]
            if is_visited[:frontier_limit].all()
            else neighbours[~is_visited][:frontier_limit]
        )
    state_columns = [
        beams["vector"],
        *(pa.array(lists, pa.list_(pa.int64())) for lists in (visited, frontiers)),
    ]
    return pa.table(
        [*merged.columns, *state_columns],
        [*merged.column_names, "vector", "visited", "frontier"],
    )
