"""Tests for sequence packing: each token is packed exactly once, capacity limits hold and little space is wasted."""

from __future__ import annotations

import math
import zlib
from collections import defaultdict
from itertools import groupby
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starmart.llm import queries
from starmart.llm.packing import (
    VectorBestFit,
    pack_documents,
    pack_pieces,
    assemble_sequences,
    tokenize_into_pieces,
)
from starmart.llm.tokens import TextEncoder, get_vocabulary_path
from starmart.llm.word_cache import TOKEN_IDS_TYPE, WordCache
from tests.llm.support import (
    Rows,
    make_documents_df,
    make_edge_case_rows,
    load_sample_rows,
    texts_by_id,
)
from tests.support import assert_rows_equal, get_executed_plan, to_sorted_tuples

fragments = st.sampled_from(
    [" ", "\n", "\u0301", "İ", "'s", "a", ".", ",", "\xa0", "<|endoftext|>"]
)
edge_case_texts = st.lists(st.text(max_size=5) | fragments)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    return TextEncoder(get_vocabulary_path(request.param)), Tokenizer.from_file(
        get_vocabulary_path(request.param)
    )


def reference_chunks(rows: Rows, max_length: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_vocabulary_path("word_bpe_49k.json"))
    chunks = []
    for doc_id, text in texts_by_id(rows).items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_idx, start in enumerate(range(0, len(ids), max_length)):
            chunk = ids[start : start + max_length]
            chunks.append((doc_id, chunk_idx, start, len(chunk), chunk.tobytes()))
    return chunks


def lengths_by_sequence(placements) -> list[list[int]]:
    """Return the chunk lengths in each sequence, asserting that the offsets are contiguous."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    return list(sequences.values())


@settings(deadline=None)
@given(st.lists(edge_case_texts.map("".join), max_size=4))
def test_token_ids_match_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


def test_full_cache_retains_most_frequently_used_words():
    misses = []
    cache = WordCache(
        lambda words: misses.extend(words)
        or pa.array([[ord(word)] for word in words], TOKEN_IDS_TYPE),
        4,
    )
    for words in ("baaacde", "aeb"):
        assert cache.encode(pa.array(words), np.array([len(words)])).to_pylist() == [
            list(map(ord, words))
        ]
    assert misses == list("bacdee")


@settings(deadline=None)
@given(
    st.lists(st.text("abcdefghij")),
    st.sampled_from([hash, len, lambda word: ord(word) % 3]),
)
def test_cached_ids_are_correct_despite_hash_collisions(texts, hash_fn):
    cache = WordCache(
        lambda words: pa.array([[ord(word)] for word in words], TOKEN_IDS_TYPE), 6
    )
    with patch("starmart.llm.word_cache.hash", hash_fn, create=True):
        encoded = [
            cache.encode(pa.array(text, pa.string()), np.array([len(text)])).to_pylist()
            for text in texts
        ]
    assert encoded == [[list(map(ord, text))] for text in texts]


@settings(deadline=None)
@given(st.lists(st.integers(1, 60), max_size=80), st.sampled_from(["norm", "dot"]))
def test_no_capacity_is_exceeded(lengths, rule):
    sequence_ids, offsets = VectorBestFit(100, 4, 4000, rule, (1, 1, 1)).place(
        np.array(lengths, np.int64)
    )
    for chunk_lengths in lengths_by_sequence(zip(sequence_ids, offsets, lengths)):
        assert (
            sum(chunk_lengths) <= 100
            and len(chunk_lengths) <= 4
            and sum(length**2 for length in chunk_lengths) <= 4000
        )


@pytest.mark.parametrize(
    ("packer", "last_sequence"),
    [
        (VectorBestFit(100), 1),
        (VectorBestFit(100, rule="dot"), 0),
        (VectorBestFit(100, weights=(0, 0, 1)), 0),
        (VectorBestFit(100, pieces=2), 0),
        (VectorBestFit(100, pieces=2, attention=4900), 2),
    ],
)
def test_sequence_assignment_depends_on_rule_weights_and_capacities(
    packer, last_sequence
):
    assert packer.place(np.array([70, 45, 40, 10]))[0].tolist() == [
        0,
        1,
        1,
        last_sequence,
    ]


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    rows = [*make_edge_case_rows(), (1, "a " * 4095), (2, "a " * 4096)]
    packed_df = pack_documents(make_documents_df(spark, rows))
    assert_rows_equal(
        packed_df.select("doc_id", "piece", "start", "length", "ids"),
        reference_chunks(rows, 4096),
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_df.collect()
    )


def test_packing_is_independent_of_input_partitioning(spark):
    rows = [(n, "a " * (n % 50)) for n in range(600)]
    chunks_df = tokenize_into_pieces(
        make_documents_df(spark, rows), get_vocabulary_path("word_bpe_49k.json"), 1, 64
    )
    first_df, second_df = (
        pack_pieces(chunks_df.repartition(n), VectorBestFit(64), pieces_per_group=100)
        for n in (1, 7)
    )
    assert to_sorted_tuples(first_df) == to_sorted_tuples(second_df)
    assert (
        max(
            map(
                sum,
                lengths_by_sequence(
                    first_df.select("sequence_id", "offset", "length").collect()
                ),
            )
        )
        == 64
    )


def test_token_ids_are_shuffled_once_and_output_is_grouped_by_sequence(
    spark, sample_dir, as_if_large
):
    packed_df = pack_documents(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    plan = get_executed_plan(packed_df)
    assert (
        plan.count("Exchange") == 1
        and plan.count("FileScan") == 1
        and "MapInArrow" in plan
    )
    placements = [(row.sequence_id, row.offset) for row in packed_df.collect()]
    runs = [
        list(run) for _, run in groupby(placements, key=lambda placement: placement[0])
    ]
    assert len(runs) == len(dict(placements)) and all(
        run == sorted(run) for run in runs
    )


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(make_documents_df(spark, [])).collect() == []


def test_query_uses_near_optimal_number_of_sequences(spark, sample_dir):
    packed_rows = queries.packed_pieces(spark, sample_dir).collect()
    expected_chunks = reference_chunks(load_sample_rows(sample_dir), 4096)
    assert_rows_equal(
        [row[:5] for row in packed_rows],
        [(*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected_chunks],
    )
    token_counts = list(
        map(
            sum,
            lengths_by_sequence(
                (row.sequence_id, row.offset, row.length) for row in packed_rows
            ),
        )
    )
    assert (
        max(token_counts) <= 4096
        and len(token_counts) <= math.ceil(sum(token_counts) / 4096) + 1
    )
