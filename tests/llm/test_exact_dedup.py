"""Tests for exact deduplication and its index, checked against a reference that groups by raw text."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.llm import exact_dedup, queries
from starmart.llm.cuckoo import KEY_DTYPE, CuckooFilter, DigestCounter
from starmart.llm.exact_dedup import DigestIndex, find_exact_duplicates
from starmart.llm.statements import EXACT_DUPLICATE_GROUPS
from tests.llm.support import make_documents_df, make_edge_case_rows, texts_by_id
from tests.support import assert_rows_equal, assert_tables_equal, run_sql


def make_hash_keys(numbers) -> np.ndarray:
    return np.array(
        [hashlib.sha256(str(number).encode()).digest() for number in numbers], KEY_DTYPE
    )


def reference_exact_dedup(texts: dict[int, str]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[text].append(doc_id)
    return [
        (doc_id, max(ids), len(ids), doc_id == max(ids))
        for ids in groups.values()
        for doc_id in ids
    ]


def test_full_filter_reports_overflow():
    assert CuckooFilter().add(make_hash_keys(range(200)))
    assert not CuckooFilter().add(make_hash_keys(range(300)))


def test_shard_filter_resizes_and_has_low_false_positive_rate():
    counter = DigestCounter()
    counter.insert(make_hash_keys(range(20_000)), np.ones(20_000, int))
    assert (
        20_000 == np.count_nonzero(counter.filter.table) > counter.filter.table.size / 4
    )
    assert counter.filter.contains(make_hash_keys(range(20_000))).all()
    assert counter.filter.contains(make_hash_keys(range(20_000, 120_000))).sum() < 30


def test_false_positives_are_not_counted_as_duplicates():
    counter = DigestCounter()
    counter.insert(make_hash_keys(range(30_000)), np.ones(30_000, int))
    unseen_keys = make_hash_keys(range(30_000, 200_000))
    false_positives = unseen_keys[counter.filter.contains(unseen_keys)]
    counter.insert(false_positives, np.ones(len(false_positives), int))
    assert len(false_positives) and counter.counts.tolist() == [1] * (
        30_000 + len(false_positives)
    )
    counter.delete(false_positives, np.ones(len(false_positives), int))
    assert counter.filter.contains(make_hash_keys(range(30_000))).all()


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.booleans(), st.lists(st.integers(0, 400), max_size=300)),
        max_size=6,
    )
)
def test_shard_counts_match_multiset(operations):
    counter, expected = DigestCounter(), Counter()
    for is_insert, numbers in operations:
        (counter.insert if is_insert else counter.delete)(
            make_hash_keys(numbers), np.ones(len(numbers), int)
        )
        expected = (
            expected + Counter(numbers) if is_insert else expected - Counter(numbers)
        )
    assert dict(zip(counter.keys, counter.counts)) == dict(
        zip(make_hash_keys(expected), expected.values())
    )
    assert counter.filter.contains(counter.keys).all() and np.count_nonzero(
        counter.filter.table
    ) == len(expected)


def test_handles_edge_cases_and_data_skew(spark, as_if_large):
    rows = [(n, "hot" if n % 3 == 0 else f"text {n // 2}") for n in range(900)]
    rows += [(-5, "Hot"), (-6, "hot "), *make_edge_case_rows()]
    assert_rows_equal(
        find_exact_duplicates(make_documents_df(spark, rows)).drop("digest"),
        reference_exact_dedup(texts_by_id(rows)),
    )


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).collect() == []


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    length_digest = F.unhex(F.sha2(F.length("text").cast("string"), 256)).alias(
        "digest"
    )
    monkeypatch.setattr(
        exact_dedup, "_digests", lambda df: df.select("doc_id", length_digest)
    )
    rows = [(1, "ab"), (2, "cd"), (3, "ab"), (4, "e")]
    assert_rows_equal(
        find_exact_duplicates(make_documents_df(spark, rows)).drop("digest"),
        reference_exact_dedup(dict(rows)),
    )


def test_saved_index_supports_upserts_and_deletes(spark, tmp_path):
    DigestIndex.of(
        make_documents_df(spark, [(1, "a"), (2, "a"), (3, "b"), (4, "c")]),
        shard_count=2,
    ).save(f"{tmp_path}/index")
    upsert_rows = [(3, "a"), *((n, f"new {n % 700}") for n in range(10, 800))]
    index = DigestIndex.open(spark, f"{tmp_path}/index").insert(
        make_documents_df(spark, upsert_rows)
    )
    index = index.delete(make_documents_df(spark, [(2, None), (4, None), (9999, None)]))
    assert_rows_equal(
        index.groups().drop("digest"),
        reference_exact_dedup({1: "a", **dict(upsert_rows)}),
    )
    query_df = make_documents_df(
        spark, [(-1, "a"), (-2, "b"), (-3, "c"), (-4, "new 500")]
    )
    assert_rows_equal(index.matches(query_df), [(-1, 3, 2), (-4, 500, 1)])


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(
        sample_dir,
        EXACT_DUPLICATE_GROUPS,
        documents=pq.read_table(f"{sample_dir}/documents.parquet"),
    )
    assert_tables_equal(queries.exact_duplicate_groups(spark, sample_dir), expected)
