"""Approximate nearest neighbour search by cosine similarity.

Runs a greedy beam search over an NN-descent graph and measures recall against a brute-force search.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.batches import flatten, sizes_to_group_indices, concat_ranges
from starmart.llm.corpus import deduplicate_by_key
from starmart.llm.exact_search import exact_search
from starmart.llm.graph_search import beam_search
from starmart.llm.neighbour_lists import (
    NEIGHBOUR_LIST_SCHEMA,
    BLOCK_OFFSET_BITS,
    top_k_from_matrix,
    vectors_to_matrix,
    merge_neighbour_lists,
)
from starmart.llm.nn_descent import neighbour_graph
from starmart.llm.scratch import (
    compute_partition_count,
    stored,
    materialize_with_total,
    storing_only_result,
)
from starmart.operators.joins import lookup_join, shuffle_join
from starmart.runtime import ship_package

log = logging.getLogger(__name__)

NODES_PER_BLOCK = 4096
WIDEST_BEAM = 1 << 14

_MIN_BLOCK_SIZE = 256
_BEAM_SLOTS_PER_BLOCK = 1 << 15
_QUERIES_PER_SCAN = 2048

# Search scores are single precision, so this many candidates beyond the top k are included in the exact reranking.
_SPARE_NODES = 16


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 5,
    target_recall: float = 0.95,
    beam: int = 256,
) -> DataFrame:
    """Find the ``k`` nearest rows of ``embeddings`` for each query. Both inputs need ``vec_id`` and ``embedding``.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and the cosine ``score`` in double precision. The beam width
    doubles until the measured recall reaches ``target_recall``, falling back to a full scan if ``WIDEST_BEAM`` is
    not enough. A query never matches the row with its own id, and ties are broken by the smaller id.

    Vectors that are null, empty, zero or have a null or non-finite component are excluded, and shorter vectors are
    zero-padded. Rows with a null id are dropped, rows are deduplicated by id (``deduplicate_by_key``), other columns
    are ignored, and empty input returns an empty result.
    """
    index = GraphIndex.build(embeddings)
    while True:
        results = index.search(queries, k, beam)
        recall = index.recall(queries, results, k)
        log.log(
            logging.INFO if recall >= target_recall else logging.WARNING,
            "Recall %.3f at beam %d",
            recall,
            beam,
        )
        if recall >= target_recall:
            return results
        if beam >= WIDEST_BEAM:
            return index.scan(queries, k)
        beam *= 2


@dataclass(frozen=True)
class GraphIndex:
    """A vector index holding the valid ``rows``, their distinct vectors as ``nodes``, and the neighbour ``graph``."""

    rows: DataFrame
    nodes: DataFrame
    graph: DataFrame
    node_count: int
    blocks: int
    width: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        degree: int = 32,
        least_gain: float = 0.01,
        nodes_per_block: int = NODES_PER_BLOCK,
    ) -> GraphIndex:
        """Index all valid rows. Duplicate vectors share a node, so they cannot displace other neighbours."""
        valid_rows = stored(_filter_valid_vectors(embeddings))
        dim = valid_rows.agg(F.max(F.size("embedding"))).first()[0] or 1
        distinct, count = materialize_with_total(_deduplicate_vectors(valid_rows))
        min_blocks = min(
            2 * valid_rows.sparkSession.sparkContext.defaultParallelism,
            count // _MIN_BLOCK_SIZE,
        )
        num_blocks = max(compute_partition_count(count, nodes_per_block), min_blocks)
        nodes = stored(_assign_node_ids(distinct, num_blocks, dim))
        graph = neighbour_graph(
            nodes.select("node", "vector"), count, degree, least_gain
        )
        return cls(valid_rows, nodes, graph, count, num_blocks, dim)

    @storing_only_result
    def search(self, queries: DataFrame, k: int = 5, beam: int = 256) -> DataFrame:
        """Run the ``nearest_neighbours`` search with a fixed ``beam`` width.

        Each distinct vector is searched once. Its entry points are its own node, if it is indexed, plus nodes
        selected by hash, so that no single node becomes a hotspot for all queries.
        """
        beam = max(beam, 2 * (k + 1))
        valid_queries = stored(_filter_valid_vectors(queries))
        distinct, count = materialize_with_total(_deduplicate_vectors(valid_queries))
        query_nodes = stored(
            _assign_node_ids(
                distinct,
                compute_partition_count(count * beam, _BEAM_SLOTS_PER_BLOCK),
                self.width,
            )
        )

        def select_entry_point(seed: Column) -> Column:
            offset = F.pmod(
                F.hash("vec_id", seed),
                compute_partition_count(self.node_count, self.blocks),
            )
            return (
                F.shiftleft(
                    F.pmod(F.xxhash64("vec_id", seed), self.blocks), BLOCK_OFFSET_BITS
                )
                + offset
            )

        entry_points = F.array_append(
            F.transform(F.sequence(F.lit(0), F.lit(beam // 8)), select_entry_point),
            F.col("own"),
        )
        joined = shuffle_join(
            query_nodes,
            self.nodes.select("embedding", F.col("node").alias("own")),
            "embedding",
            "left",
        )
        initial_state = joined.select(
            "node", "vector", F.array_compact(entry_points).alias("frontier")
        )
        neighbour_lists = beam_search(
            initial_state,
            self.nodes.select("node", "vector"),
            self.blocks,
            self.graph,
            beam,
        )
        return self._ranked(
            valid_queries, shuffle_join(query_nodes, neighbour_lists, "node"), k
        )

    @storing_only_result
    def scan(
        self, queries: DataFrame, k: int = 5, queries_per_block: int = _QUERIES_PER_SCAN
    ) -> DataFrame:
        """Run the exact equivalent of ``search`` by scoring every query against every node, without the graph."""
        valid_queries = stored(_filter_valid_vectors(queries))
        distinct, count = materialize_with_total(_deduplicate_vectors(valid_queries))
        num_query_blocks = compute_partition_count(count, queries_per_block)
        query_nodes = stored(_assign_node_ids(distinct, num_query_blocks, self.width))
        neighbour_lists = exact_search(
            query_nodes, num_query_blocks, self.nodes, self.blocks, k + _SPARE_NODES
        )
        return self._ranked(
            valid_queries, shuffle_join(query_nodes, neighbour_lists, "node"), k
        )

    def recall(
        self, queries: DataFrame, results: DataFrame, k: int = 5, sample_size: int = 256
    ) -> float:
        """Estimate the recall@k of ``results`` using a brute-force search for at most ``sample_size`` queries."""
        sampled_queries = stored(
            _filter_valid_vectors(queries)
            .orderBy(F.xxhash64("vec_id"))
            .limit(sample_size)
        )
        query_nodes = stored(
            _assign_node_ids(
                _deduplicate_vectors(sampled_queries), sample_size, self.width
            )
        )
        sample = query_nodes.select("node", "vector").toArrow()
        if not sample.num_rows:
            return 1.0
        node_ids = sample["node"].to_numpy()
        vectors = vectors_to_matrix(sample["vector"])

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                scores = vectors @ vectors_to_matrix(batch["vector"]).T
                yield from top_k_from_matrix(
                    node_ids, batch["node"].to_numpy(), scores, k + _SPARE_NODES
                ).to_batches()

        exact_lists = merge_neighbour_lists(
            self.nodes.select("node", "vector").mapInArrow(
                score_batches, NEIGHBOUR_LIST_SCHEMA
            ),
            k + _SPARE_NODES,
        )
        ground_truth = self._ranked(
            sampled_queries, shuffle_join(query_nodes, exact_lists, "node"), k
        ).groupBy("query_id")
        expected = ground_truth.agg(
            F.expr("count(*) AS due"), F.expr("min(score) AS bar")
        )
        joined = shuffle_join(expected, results, "query_id", "left")
        hits = joined.groupBy("query_id", "due").agg(
            F.expr("count_if(score >= bar) AS hits")
        )
        return hits.agg(F.expr("coalesce(sum(hits) / sum(due), 1)")).first()[0]

    def _ranked(
        self, queries: DataFrame, neighbour_lists: DataFrame, k: int
    ) -> DataFrame:
        """Rerank the rows of the top candidate nodes exactly and return ``k`` per query, excluding self-matches."""
        pairs = neighbour_lists.select(
            "embedding", F.explode(F.slice("neighbours", 1, k + _SPARE_NODES))
        ).toDF("query", "node")
        # Only the smallest ids of a duplicated vector can be returned. Spark applies this limit within each task first.
        row_num = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
        eligible = self.rows.withColumn("copy", row_num).where(F.col("copy") <= k + 1)
        candidates = shuffle_join(
            pairs,
            shuffle_join(eligible, self.nodes.select("embedding", "node"), "embedding"),
            "node",
        )
        cosine = _dot("query", "embedding") / (
            F.sqrt(_dot("query", "query")) * F.sqrt(_dot("embedding", "embedding"))
        )
        sorted_matches = F.sort_array(
            F.collect_list(F.struct((-cosine).alias("negated"), "vec_id"))
        )
        top_matches = stored(
            candidates.groupBy("query")
            .agg(F.slice(sorted_matches, 1, k + 1))
            .toDF("embedding", "best")
        )

        non_self_matches = F.slice(
            F.filter("best", lambda row: row["vec_id"] != F.col("query_id")), 1, k
        )
        joined = lookup_join(
            queries.withColumnRenamed("vec_id", "query_id"),
            top_matches,
            ["embedding"],
            "inner",
        )
        return joined.select(
            "query_id", F.posexplode(non_self_matches).alias("place", "row")
        ).selectExpr(
            "query_id", "place + 1 AS rank", "row.vec_id", "-row.negated AS score"
        )


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"))


def _dot(left: str, right: str) -> Column:
    products = F.zip_with(left, right, lambda x, y: F.coalesce(x * y, F.lit(0.0)))
    return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda component: F.abs(component) < float("inf"))
    return deduplicate_by_key(typed, "vec_id", "embedding").where(
        is_finite & (_dot("embedding", "embedding") > 0)
    )


def _assign_node_ids(vectors: DataFrame, num_blocks: int, dim: int) -> DataFrame:
    """Hash-partition ``vectors`` into blocks, adding a ``node`` id and a normalized ``vector`` of ``dim`` floats."""
    ship_package(vectors.sparkSession)

    def build_block_nodes(key: tuple, block: pa.Table) -> pa.Table:
        block = block.select(["vec_id", "embedding"]).sort_by("vec_id")
        components, sizes = flatten(block["embedding"])
        dense = np.zeros((len(sizes), max(dim, sizes.max())))
        dense[sizes_to_group_indices(sizes), concat_ranges(0, sizes)] = components
        normalized = (dense / np.linalg.norm(dense, axis=1, keepdims=True))[
            :, :dim
        ].astype(np.float32)
        block = block.append_column(
            "node",
            pa.array((key[0].as_py() << BLOCK_OFFSET_BITS) + np.arange(len(sizes))),
        )
        return block.append_column(
            "vector", pa.array([vector.tobytes() for vector in normalized])
        )

    partitioned = vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), num_blocks))
    return partitioned.groupBy("block").applyInArrow(
        build_block_nodes,
        "vec_id long, embedding array<double>, node long, vector binary",
    )
