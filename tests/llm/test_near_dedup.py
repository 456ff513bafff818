"""Tests for near-duplicate grouping, checked against a brute-force pairwise comparison of shingle sets."""

from __future__ import annotations

import random
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import near_dedup, queries
from starmart.llm.components import least_linked_ids
from starmart.llm.minhash import MinMaxHash
from starmart.llm.near_dedup import SHINGLES_PER_BLOCK, near_duplicates
from tests.llm.support import (
    Rows,
    make_documents_df,
    make_edge_case_rows,
    generate_random_text,
    load_sample_rows,
    texts_by_id,
    split_words,
)
from tests.support import assert_rows_equal, columns


def reference_connected_components(ids, edges) -> dict[int, int]:
    components = {doc_id: {doc_id} for doc_id in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {doc_id: min(component) for doc_id, component in components.items()}


def brute_force_near_dedup(rows: Rows, shingle_size: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts_by_id(rows).items():
        words = split_words(text.encode().lower().decode())
        shingles[doc_id] = {
            " ".join(words[n : n + shingle_size])
            for n in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    pairs = (
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a] and 0.8 <= len(shingles[b]) / len(shingles[a]) <= 1.25
    )
    edges = [
        (a, b)
        for a, b in pairs
        if 9 * len(shingles[a] & shingles[b])
        >= 4 * (len(shingles[a]) + len(shingles[b]))
    ]
    component_ids = reference_connected_components(shingles, edges)
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in shingles
    ]


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = generate_random_text(rng, 1)
    return " ".join(words)


@pytest.mark.parametrize("shingles_per_block", [SHINGLES_PER_BLOCK, 4000])
def test_clusters_chains_and_near_misses_match_brute_force(
    spark, as_if_large, shingles_per_block
):
    rng = random.Random(1)
    base = generate_random_text(rng, 150)
    chain = [generate_random_text(rng, 150)]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    cluster = [apply_random_edits(rng, base, rng.randrange(7)) for _ in range(200)]
    texts = [
        *chain,
        *cluster,
        *(apply_random_edits(rng, text, 2) for text in cluster[:60]),
        base.upper(),
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts, -20), *make_edge_case_rows()]
    assert_rows_equal(
        near_duplicates(
            make_documents_df(spark, rows), shingles_per_block=shingles_per_block
        ),
        brute_force_near_dedup(rows, 5),
    )


def test_documents_sharing_only_a_passage_skip_blockwise_comparison(spark, monkeypatch):
    rng = random.Random(9)
    passage = generate_random_text(rng, 100)
    rows = [(n, f"{passage} {generate_random_text(rng, 30)}") for n in range(400)]
    monkeypatch.setattr(near_dedup, "_stray_tiles", Mock(side_effect=AssertionError))
    assert (
        near_duplicates(make_documents_df(spark, rows), shingles_per_block=4000)
        .where("kept")
        .count()
        == 400
    )


def test_threshold_is_inclusive_and_only_ascii_is_lowercased(spark):
    rows = enumerate(
        [
            "a b c d e f g h",
            "A b c d e f g h i",
            "j k l m n o p",
            "j k l m n o p q",
            "É",
            "é",
        ],
        1,
    )
    result_df = near_duplicates(make_documents_df(spark, rows)).select(
        "doc_id", "component_id"
    )
    assert_rows_equal(result_df, [(1, 1), (2, 1), (3, 3), (4, 4), (5, 5), (6, 6)])


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_input_without_shingles(spark, rows):
    assert_rows_equal(
        near_duplicates(make_documents_df(spark, rows)),
        [(doc_id, 0, doc_id, True) for doc_id, _ in rows],
    )


def test_signatures_estimate_jaccard_similarity_without_bias():
    hasher = MinMaxHash(shingle_words=1)
    estimates = []
    for trial in range(300):
        texts = [
            " ".join(f"{trial}-{n}" for n in range(start, start + 90))
            for start in (0, 10)
        ]
        signature_a, signature_b = hasher.signatures(
            hasher.shingle_sets(pa.array(texts))
        )
        estimates.append((signature_a == signature_b).mean())
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.005)
    assert np.var(estimates) < 1.2 * 0.8 * 0.2 / (hasher.bands * hasher.rows)


def test_connected_components_are_merged_across_tasks(spark):
    rng = random.Random(2)
    ids = rng.sample(range(10_000), 400)
    edges = [
        *zip(ids[:200], ids[1:201]),
        *((rng.choice(ids[201:]), rng.choice(ids[201:])) for _ in range(90)),
    ]
    result_df = least_linked_ids(
        columns(spark, edges, a="bigint", b="bigint"), len(edges), links_per_task=60
    )
    assert_rows_equal(
        result_df,
        reference_connected_components(
            {node for edge in edges for node in edge}, edges
        ).items(),
    )


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    assert_rows_equal(
        queries.near_duplicate_groups(spark, sample_dir),
        brute_force_near_dedup(load_sample_rows(sample_dir), 4),
    )
