"""Tests for near-duplicate line removal, checked against brute-force pairwise edit distance."""

from __future__ import annotations

import random
from collections import defaultdict
from os.path import commonprefix

import pytest

from starmart.llm import queries
from starmart.llm.line_dedup import generate_deletion_variants, remove_repeated_lines
from tests.llm.support import (
    Rows,
    make_documents_df,
    make_edge_case_rows,
    generate_random_text,
    load_sample_rows,
    texts_by_id,
    split_words,
)
from tests.support import assert_rows_equal, columns, get_executed_plan


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    if left == right or not max_edits:
        return left == right
    prefix_len = len(commonprefix([left, right]))
    return any(
        is_within_edit_distance(
            left[prefix_len + a :], right[prefix_len + b :], max_edits - 1
        )
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def brute_force_line_dedup(rows: Rows, max_edits: int) -> list[tuple]:
    seen_by_length, results = defaultdict(set), []
    for doc_id, text in texts_by_id(rows).items():
        lines, retained_lines = text.split("\n"), []
        for line in lines:
            candidates = (
                candidate
                for length in range(len(line) - max_edits, len(line) + max_edits + 1)
                for candidate in seen_by_length[length]
            )
            if not split_words(line) or not any(
                is_within_edit_distance(line, candidate, max_edits)
                for candidate in candidates
            ):
                retained_lines.append(line)
            if split_words(line):
                seen_by_length[len(line)].add(line)
        results.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines) if text else 0,
                len(lines) - len(retained_lines),
            )
        )
    return results


def add_typos(rng: random.Random, line: str) -> str:
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(line) + 1)
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "😀"])
            + line[pos + rng.randrange(2) :]
        )
    return line


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_matches_brute_force_with_random_typos(spark, as_if_large, edits):
    rng = random.Random(edits)
    lines = [
        "".join(rng.choices("ab é😀\r", k=length))
        for length in (0, 1, 2, 3, 8, 31, 32, 33, 34, 64, 65, 97)
    ]
    rows = [
        (n, "\n".join(add_typos(rng, rng.choice(lines)) for _ in range(6)))
        for n in range(-3, 90)
    ]
    assert_rows_equal(
        remove_repeated_lines(make_documents_df(spark, rows), edits),
        brute_force_line_dedup(rows, edits),
    )


def test_handles_edge_cases_long_near_duplicates_and_data_skew(spark):
    long_line = generate_random_text(random.Random(4), 4000)
    rows = [*make_edge_case_rows(), (1, long_line), (2, f"{long_line}!")]
    rows += [(n, f"menu\n\n{n * 7919**3}\n") for n in range(3, 300)]
    assert_rows_equal(
        remove_repeated_lines(make_documents_df(spark, rows)),
        brute_force_line_dedup(rows, 1),
    )


def test_compares_against_input_lines_and_counts_transpositions_as_two_edits(spark):
    cleaned_df = remove_repeated_lines(
        make_documents_df(spark, [(2, "abcx\nabyx\nbacd"), (1, "abcd")])
    )
    assert_rows_equal(cleaned_df, [(1, "abcd", 1, 0), (2, "bacd", 3, 2)])


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(make_documents_df(spark, [])).collect() == []


def test_generates_all_deletion_variants_without_python_udfs(spark):
    variants_df = generate_deletion_variants(
        columns(spark, [(1, 0, "abb")], doc_id="bigint", number="int", line="string"), 1
    )
    assert (variants_df.count(), variants_df.select("key").distinct().count()) == (4, 3)
    assert not any(
        keyword in get_executed_plan(variants_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    assert_rows_equal(
        queries.repeated_line_removal(spark, sample_dir),
        brute_force_line_dedup(load_sample_rows(sample_dir), 1),
    )
