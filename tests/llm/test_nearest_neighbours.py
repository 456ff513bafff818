"""Tests for nearest-neighbour search, checked against brute-force k-NN."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starmart.llm import queries, scratch
from starmart.llm.nearest_neighbours import GraphIndex, nearest_neighbours
from starmart.runtime import materialize
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal, get_executed_plan, to_sorted_tuples


def make_embeddings_df(spark, rows):
    ids = pa.array([row[0] for row in rows], pa.int64())
    vectors = pa.array([row[1] for row in rows], pa.list_(pa.float64()))
    return with_conflicting_columns(
        spark.createDataFrame(pa.table({"vec_id": ids, "embedding": vectors}))
    )


def brute_force_knn(
    ids: np.ndarray, vectors: np.ndarray, k: int = 5
) -> dict[tuple[int, int], float]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    neighbours = {}
    for query_idx in np.flatnonzero(ids % 50 == 0):
        scores = (unit_vectors * unit_vectors[query_idx]).sum(axis=1)
        top_k = [idx for idx in np.lexsort((ids, -scores)) if idx != query_idx][:k]
        neighbours |= {(ids[query_idx], ids[idx]): scores[idx] for idx in top_k}
    return neighbours


def compute_recall(result_df, expected: dict) -> float:
    hits = [
        (score, expected[query_id, vec_id])
        for query_id, _, vec_id, score in to_sorted_tuples(result_df)
        if (query_id, vec_id) in expected
    ]
    assert all(
        math.isclose(score, expected_score, abs_tol=1e-12)
        for score, expected_score in hits
    )
    return len(hits) / len(expected)


def test_narrow_beam_recall_across_blocks_with_clusters_and_duplicates(
    spark, as_if_large
):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(6000, 8))
    vectors[::3] = vectors[0]
    vectors[1:1500:3] = vectors[1] + 0.02 * rng.normal(size=(500, 8))
    embeddings_df = make_embeddings_df(spark, list(enumerate(vectors)))
    queries_df = embeddings_df.where("vec_id % 50 = 0")
    index = GraphIndex.build(embeddings_df, degree=10, nodes_per_block=500)
    result_df = index.search(queries_df, beam=16)
    recall = compute_recall(result_df, brute_force_knn(np.arange(6000), vectors))
    assert recall >= 0.95 and index.recall(queries_df, result_df) == pytest.approx(
        recall
    )

    unindexed_df = make_embeddings_df(
        spark, list(enumerate(rng.normal(size=(40, 8)), 10_000))
    )
    assert index.recall(unindexed_df, index.search(unindexed_df, beam=32)) >= 0.9


def test_falls_back_to_full_scan_when_max_beam_misses_recall_target(
    spark, as_if_large, monkeypatch
):
    vectors = np.random.default_rng(1).normal(size=(1500, 16))
    vectors[::3] = vectors[0]
    embeddings_df = make_embeddings_df(spark, list(enumerate(vectors)))
    expected = brute_force_knn(np.arange(1500), vectors)
    queries_df = embeddings_df.where("vec_id % 50 = 0")
    sparse_index = GraphIndex.build(embeddings_df, degree=1, nodes_per_block=200)
    assert compute_recall(sparse_index.search(queries_df, beam=12), expected) < 0.9
    assert (
        compute_recall(sparse_index.scan(queries_df, queries_per_block=1), expected)
        == 1
    )

    monkeypatch.setattr(GraphIndex, "build", lambda _: sparse_index)
    monkeypatch.setattr("starmart.llm.nearest_neighbours.WIDEST_BEAM", 12)
    assert (
        compute_recall(nearest_neighbours(embeddings_df, queries_df, beam=12), expected)
        == 1
    )


def test_vectors_and_edges_are_not_broadcast_even_when_files_are_small(
    spark, monkeypatch
):
    schemas_with_broadcast = set()

    def materialize_spy(df):
        if "BroadcastExchange" in get_executed_plan(df):
            schemas_with_broadcast.add(tuple(df.columns))
        return materialize(df)

    monkeypatch.setattr(scratch, "materialize", materialize_spy)
    vectors = np.random.default_rng(2).normal(size=(200, 8))
    embeddings_df = make_embeddings_df(spark, list(enumerate(vectors)))
    result_df = nearest_neighbours(
        embeddings_df, embeddings_df.where("vec_id % 50 = 0")
    )
    assert compute_recall(result_df, brute_force_knn(np.arange(200), vectors)) == 1
    # The final results are joined as materialized, so their actual size determines the join strategy.
    assert schemas_with_broadcast == {("query_id", "rank", "vec_id", "score")}


def test_handles_edge_case_vectors_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [2.0]),
        (2, [5.0, 0.0]),
        *[(4, [-1.0, 0.0])] * 2,
        (None, [1.0, 0.0]),
    ]
    rows += enumerate(invalid_vectors, 48)
    embeddings_df = make_embeddings_df(spark, rows)
    result_df = nearest_neighbours(
        embeddings_df, embeddings_df.where("vec_id % 50 = 0")
    )
    assert_rows_equal(result_df, [(0, 1, 2, 1.0), (0, 2, 3, 1.0), (0, 3, 4, -1.0)])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_query_without_candidates_returns_no_rows(spark, rows):
    assert (
        nearest_neighbours(
            make_embeddings_df(spark, rows), make_embeddings_df(spark, [(0, [1.0])])
        ).collect()
        == []
    )


def test_empty_query_set_returns_no_rows(spark):
    assert (
        nearest_neighbours(
            make_embeddings_df(spark, [(0, [1.0])]), make_embeddings_df(spark, [])
        ).collect()
        == []
    )


def test_query_meets_recall_target(spark, large_dir):
    table = pq.read_table(f"{large_dir}/embeddings.parquet")
    expected = brute_force_knn(
        table["vec_id"].to_numpy(), np.array(table["embedding"].to_pylist())
    )
    assert (
        compute_recall(queries.nearest_embeddings(spark, large_dir), expected) >= 0.95
    )
