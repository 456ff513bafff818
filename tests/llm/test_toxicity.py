"""Tests for toxicity scoring: the passage scan against a brute-force reference, and accuracy on held-out documents."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starmart.llm import queries
from starmart.llm.tables import read_corpus_table
from starmart.llm.toxic_lexicon import find_maximal_passages
from starmart.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_random_text,
)
from tests.support import columns


def make_labels_df(spark, rows):
    return columns(spark, rows, doc_id="bigint", toxic="int")


def reference_maximal_spans(scores: list[int], offset: int = 0) -> list[tuple]:
    bounds = combinations(range(len(scores) + 1), 2)
    spans = [(sum(scores[start:end]), start - end, start, end) for start, end in bounds]
    total, _, start, end = max(spans, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    left = reference_maximal_spans(scores[:start], offset)
    right = reference_maximal_spans(scores[end:], offset + end)
    return [*left, (offset + start, offset + end, total), *right]


@pytest.fixture(scope="module")
def model(spark):
    # The toxic terms are synthetic: "zorb" with any suffix. "zorbing" is benign, and so is "quux", even though it
    # appears in many near-duplicates of one toxic document.
    rng = random.Random(5)
    toxic = [
        f"{generate_random_text(rng, 40)} zorb{n % 9} {generate_random_text(rng, 30)} zorb{n % 7}"
        for n in range(120)
    ]
    toxic += [f"{toxic[0]} quux {n}" for n in range(60)]
    clean = [
        generate_random_text(rng, 80) + " zorbing" * (n % 200 == 0) for n in range(800)
    ]
    labels = [(n, int(n < len(toxic))) for n in range(len(toxic + clean))]
    return fit_toxicity_model(
        make_documents_df(spark, [*enumerate(toxic + clean), *make_edge_case_rows()]),
        make_labels_df(
            spark, [*labels, (0, 0), (None, 1), (9000, 0), (9004, None), (123_456, 1)]
        ),
    )


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_scan_finds_all_maximal_segments(scores):
    assert find_maximal_passages(np.array(scores, float)) == reference_maximal_spans(
        scores
    )


def test_finds_all_toxic_passages_in_long_document(spark, model):
    filler = generate_random_text(random.Random(6), 100_000)
    docs_df = make_documents_df(
        spark, [(1, f"{filler} ZORB1, zorb2 zorb3! {filler} (zorbest) w1 zorb4 zorb5")]
    )
    (row,) = score_toxicity(docs_df, model).collect()
    assert row.score > 0.9
    assert [(passage.start, passage.end) for passage in row.passages] == [
        (100_000, 100_003),
        (200_003, 200_007),
    ]


def test_edge_case_rows_and_benign_lookalikes_are_not_flagged(spark, model):
    rows = [*make_edge_case_rows(), (1, "we went zorbing"), (2, "a quux here")]
    scored_rows = score_toxicity(make_documents_df(spark, rows), model).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score < 0.5 for row in scored_rows
    )


@pytest.mark.parametrize("known", [[], [(1, 0)], [(1, 1)]])
def test_flags_nothing_unless_trained_on_both_classes(spark, known):
    docs_df = make_documents_df(spark, [(1, "some text")])
    model = fit_toxicity_model(docs_df, make_labels_df(spark, known))
    assert score_toxicity(docs_df, model).first().score < 0.5
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []


def test_precision_and_recall_on_held_out_documents(spark, large_dir):
    scored_df = queries.document_toxicity(spark, large_dir).where("held_out")
    rows = scored_df.join(
        read_corpus_table(spark, large_dir, "labels"), "doc_id"
    ).collect()
    # Some low-quality documents are labelled toxic even though they no longer contain any toxic words.
    assert np.mean([row.predicted for row in rows if row.toxic and row.quality]) >= 0.97
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.9
    assert np.mean([row.toxic for row in rows if row.predicted]) >= 0.97
