"""Tests that hot join keys, shared by a third of the documents, are salted regardless of AQE skew handling."""

from __future__ import annotations

import random
import re

import pytest

from starmart.llm import scratch
from starmart.llm.line_dedup import remove_repeated_lines
from starmart.llm.near_dedup import near_duplicates
from starmart.llm.substring_dedup import remove_repeated_passages
from starmart.runtime import materialize
from tests.llm.support import make_documents_df, generate_random_text
from tests.support import get_executed_plan

NUM_DOCUMENTS = 300


@pytest.fixture
def joins(as_if_large, monkeypatch) -> set[tuple[str, ...]]:
    """Capture the join keys in the plan of every DataFrame that the test materializes."""
    join_keys = set()

    def materialize_spy(df):
        join_keys.update(
            tuple(re.findall(r"(\w+)#", keys))
            for keys in re.findall(r"Join \[(.*?)\]", get_executed_plan(df))
        )
        return materialize(df)

    monkeypatch.setattr(scratch, "materialize", materialize_spy)
    return join_keys


def make_skewed_corpus(spark, num_words: int, make_suffix):
    """Build a corpus where every third text is a shared passage plus ``make_suffix(doc_id)``; the rest are random."""
    rng = random.Random(4)
    passage = generate_random_text(rng, num_words)
    return make_documents_df(
        spark,
        [
            (
                n,
                (
                    generate_random_text(rng, num_words)
                    if n % 3
                    else passage + make_suffix(n)
                ),
            )
            for n in range(NUM_DOCUMENTS)
        ],
    )


def test_substring_dedup_salts_join_on_common_passage(spark, joins):
    cleaned_df = remove_repeated_passages(make_skewed_corpus(spark, 50, lambda n: ""))
    assert cleaned_df.where("n_removed = 50").count() == NUM_DOCUMENTS // 3 - 1
    assert ("anchor", "_salt") in joins and ("anchor",) not in joins


def test_near_dedup_salts_join_on_large_cluster(spark, joins):
    groups_df = near_duplicates(
        make_skewed_corpus(spark, 100, lambda n: f" end{n}"), shingles_per_block=4000
    )
    assert groups_df.where("NOT kept").count() == NUM_DOCUMENTS // 3 - 1
    assert ("cell", "_salt") in joins and ("cell",) not in joins


def test_line_dedup_salts_join_on_common_prefix(spark, joins):
    cleaned_df = remove_repeated_lines(
        make_skewed_corpus(spark, 10, lambda n: f" {n:03} {n:03}")
    )
    assert cleaned_df.where("n_removed = 0").count() == NUM_DOCUMENTS
    assert ("segment", "_salt") in joins and ("segment",) not in joins
