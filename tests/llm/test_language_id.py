"""Tests for language identification: the kernel against a set-based reference, and held-out accuracy."""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starmart.llm import queries
from starmart.llm.language_id import (
    NgramPresenceMatrix,
    fit_language_model,
    identify_languages,
)
from starmart.llm.tables import read_corpus_table
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, columns


def make_labelled_df(spark, rows):
    return with_conflicting_columns(columns(spark, rows, lang="string", text="string"))


def test_kernel_counts_shared_ngrams_of_all_lengths():
    texts = ["banana", "Bandana", "ñandú 😀", "x"]
    ngram_sets = [
        {
            f" {text.lower()} "[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(text) + 2)
        }
        for text in texts
    ]
    expected = [
        [len(left & right) / math.sqrt(len(left) * len(right)) for right in ngram_sets]
        for left in ngram_sets
    ]
    (block,) = NgramPresenceMatrix.blocks(pa.array(texts), longest=3)
    assert block.kernel(block) == pytest.approx(np.array(expected))


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    docs_df = read_corpus_table(spark, sample_dir, "documents")
    rows = (
        queries.document_languages(spark, sample_dir).join(docs_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.97


def test_handles_edge_cases_and_does_not_truncate_long_text(spark):
    training_rows = [
        ("w", "w1 w23 w456 w7890"),
        *[("o", "one none tone")] * 300,
        (None, "one"),
        ("x", None),
        ("y", "123"),
    ]
    model = fit_language_model(make_labelled_df(spark, training_rows))
    rows = [*make_edge_case_rows(), (1, "12 + 3!"), (2, "-" * 300_000 + " tone")]
    predictions = identify_languages(make_documents_df(spark, rows), model).collect()
    predictions_by_id = {row.doc_id: row for row in predictions}
    assert model.languages == ["o", "w"] and len(predictions) == len(rows)
    assert {predictions_by_id[doc_id][1:] for doc_id in (1, 9000, 9002, 9003)} == {
        ("und", 0.0)
    }
    assert [predictions_by_id[doc_id].lang_pred for doc_id in (2, 9004, 9007)] == [
        "o",
        "o",
        "w",
    ]


def test_model_is_independent_of_partitioning(spark, sample_dir):
    docs_df = read_corpus_table(spark, sample_dir, "documents")
    single_partition_model, multi_partition_model = (
        fit_language_model(docs_df.repartition(n, F.length("text")), 160, 32)
        for n in (1, 5)
    )
    assert single_partition_model.weights == pytest.approx(
        multi_partition_model.weights, abs=1e-4
    )


def test_handles_empty_input(spark):
    model = fit_language_model(make_labelled_df(spark, []))
    assert_rows_equal(
        identify_languages(make_documents_df(spark, [(1, "text")]), model),
        [(1, "und", 0.0)],
    )
    assert identify_languages(make_documents_df(spark, []), model).collect() == []
