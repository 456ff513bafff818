"""Tests for substring deduplication, checked against a brute-force lookup of every sliding window."""

from __future__ import annotations

import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import queries
from starmart.llm.recompression import find_window_anchors
from starmart.llm.statements import REPEATED_PASSAGE_REMOVAL
from starmart.llm.substring_dedup import remove_repeated_passages
from starmart.llm.words import mix64
from tests.llm.support import (
    Rows,
    make_documents_df,
    make_edge_case_rows,
    generate_random_text,
    texts_by_id,
    split_words,
)
from tests.support import assert_rows_equal, assert_tables_equal, run_sql

sequences = st.lists(st.integers(1, 3), max_size=90)


def brute_force_substring_dedup(rows: Rows, window: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in texts_by_id(rows).items():
        words = split_words(text)
        ngrams = [tuple(words[n : n + window]) for n in range(len(words) - window + 1)]
        removed = {
            n + offset
            for n, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        results.append(
            (
                doc_id,
                len(words),
                len(removed),
                [word for n, word in enumerate(words) if n not in removed],
            )
        )
        seen.update(ngrams)
    return results


@settings(deadline=None, max_examples=300)
@given(sequences, sequences, sequences, st.sampled_from([1, 2, 7, 20, 50]))
def test_anchor_depends_only_on_its_window(prefix, passage, suffix, window):
    passage_hashes, document_hashes = (
        mix64(np.array(words, np.uint64))
        for words in (passage, prefix + passage + suffix)
    )
    anchors = find_window_anchors(passage_hashes, window)
    assert (
        find_window_anchors(document_hashes, window)[len(prefix) :][: len(anchors)]
        == anchors
    ).all()


def test_distinct_anchor_count_is_well_below_window_count():
    word_hashes = mix64(
        np.random.default_rng(0).integers(1, 1000, 50_000).astype(np.uint64)
    )
    assert len(np.unique(find_window_anchors(word_hashes, 50))) < len(word_hashes) / 6


@pytest.mark.parametrize("window", [50, 6])
def test_shared_passages_repeated_words_and_edge_cases_match_brute_force(
    spark, as_if_large, window
):
    rng = random.Random(3)
    passage = generate_random_text(rng, 80)
    short_passage = generate_random_text(rng, 49)
    shared_passages = [
        passage,
        short_passage,
        "ha " * 70,
        "ha ho " * 40,
        " ".join(passage.split()[10:60]),
    ]
    texts = [
        f"{generate_random_text(rng, n % 30)}\n{rng.choice(shared_passages)}\t{generate_random_text(rng, n % 7)}"
        for n in range(200)
    ]
    unshared_passage = generate_random_text(rng, 60)
    texts += [
        f"{unshared_passage} {unshared_passage}",
        *(generate_random_text(rng, 300, vocabulary=2) for _ in range(9)),
    ]
    rows = [*enumerate(texts, -9), *make_edge_case_rows()]
    cleaned_rows = remove_repeated_passages(
        make_documents_df(spark, rows), window, windows_per_shard=500
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in cleaned_rows
    ]
    assert_rows_equal(actual, brute_force_substring_dedup(rows, window))


def test_preserves_non_duplicate_text_and_other_columns(spark):
    docs_df = make_documents_df(
        spark,
        [
            (1, "a b c"),
            (2, " x\t\ta  b\nc é\n\nz "),
            (3, None),
            (4, "a b c\n"),
            (5, "A b c"),
        ],
    )
    cleaned_df = remove_repeated_passages(docs_df, window=3, counts=False)
    assert cleaned_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        cleaned_df.select("doc_id", "text"),
        enumerate(["a b c", " x\t\té\n\nz ", None, "", "A b c"], 1),
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(
        sample_dir,
        REPEATED_PASSAGE_REMOVAL,
        documents=pq.read_table(f"{sample_dir}/documents.parquet"),
    )
    assert_tables_equal(queries.repeated_passage_removal(spark, sample_dir), expected)
