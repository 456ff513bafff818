"""Tests for chat windows: token budget, history, loss mask and lossless round trip. All turns are synthetic."""

from __future__ import annotations

import hashlib
import random
from itertools import groupby, product

import pytest
from pyspark.sql import functions as F

from starmart.llm.chat import (
    TEMPLATE_TOKENS,
    build_chat_windows,
    extract_loss_texts,
    parse_turns,
    compute_transcript_digests,
)
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal, columns, get_executed_plan, settings


def make_conversations_df(spark, rows):
    return with_conflicting_columns(
        columns(
            spark, rows, conv_id="bigint", turn="bigint", role="string", text="string"
        )
    )


def collect_by_conversation(windows_df) -> dict[int, list]:
    parsed_columns = {
        "turns": parse_turns(F.col("text")),
        "targets": extract_loss_texts(F.col("text"), F.col("loss_spans")),
    }
    rows = sorted(
        windows_df.withColumns(parsed_columns).collect(),
        key=lambda row: (row.conv_id, row.window),
    )
    return {
        conv_id: list(group)
        for conv_id, group in groupby(rows, lambda row: row.conv_id)
    }


def count_turn_tokens(turns) -> int:
    return sum(len(text) + TEMPLATE_TOKENS for _, text in turns)


def test_applies_chat_template_and_loss_mask(spark):
    rows = [
        (1, 0, "system", "be 😀"),
        (1, 1, "user", "a<|b"),
        (1, 2, "assistant", "ok"),
    ]
    (window,) = build_chat_windows(make_conversations_df(spark, rows)).collect()
    expected = (
        "<|im_start|>system\nbe 😀<|im_end|>\n"
        "<|im_start|>user\na<\\|b<|im_end|>\n"
        "<|im_start|>assistant\nok<|im_end|>\n"
    )
    assert (window.text, window.n_repeated, window.loss_spans) == (
        expected,
        0,
        [(expected.index("ok"), 2)],
    )


@pytest.mark.parametrize(("budget", "history"), [(200, 60), (90, 500), (60, 0)])
def test_windows_respect_token_budget_and_train_on_each_response_once(
    spark, as_if_large, budget, history
):
    rng, conversations = random.Random(budget), {}
    for conv_id, num_turns in enumerate([500, *range(1, 40)]):
        roles = ["system"] * (conv_id % 2 == 0) + [
            ("user", "assistant")[n % 2] for n in range(num_turns)
        ]
        conversations[conv_id] = [
            (role, f"{n}" + "x" * rng.choice([0, 3, 9, 20, 45, 300]))
            for n, role in enumerate(roles)
        ]
    rows = [
        (conv_id, n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    windows_by_conv = collect_by_conversation(
        build_chat_windows(
            make_conversations_df(spark, rows).repartition(5), budget, history, F.length
        )
    )

    num_history_turns = 0
    for conv_id, turns in conversations.items():
        offset = 0
        for window in windows_by_conv[conv_id]:
            system_turns = turns[:1] if offset and turns[0][0] == "system" else []
            history_turns, new_turns = (
                window.turns[len(system_turns) : window.n_repeated],
                window.turns[window.n_repeated :],
            )
            assert (
                new_turns
                and window.turns
                == system_turns
                + turns[offset - len(history_turns) : offset + len(new_turns)]
            )
            assert window.targets == [
                text for role, text in new_turns if role == "assistant"
            ]
            assert (
                window.n_tokens == count_turn_tokens(window.turns)
                and count_turn_tokens(history_turns) <= history
            )
            assert window.n_tokens <= budget or (len(new_turns), history_turns) == (
                1,
                [],
            )
            offset = offset + len(new_turns)
            num_history_turns = num_history_turns + len(history_turns)
        assert offset == len(turns)
    assert bool(num_history_turns) == bool(history)


def test_skewed_conversation_is_distributed_across_partitions(spark, as_if_large):
    turns_df = spark.range(0, 6000, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, 0, id div 6) AS conv_id",
        "id AS turn",
        "IF(id = 0, 'system', 'user') AS role",
        "'hi' AS text",
    )
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"},
    ):
        partition_totals = (
            build_chat_windows(turns_df, 100, 20)
            .groupBy(F.spark_partition_id())
            .sum("n_tokens")
            .collect()
        )
    assert max(tokens for _, tokens in partition_totals) < 0.2 * sum(
        tokens for _, tokens in partition_totals
    )


def test_special_tokens_round_trip_without_injecting_turns(spark):
    fragments = ["", "<", "|", "\\", "\n", "<|im_end|>\n", "<|im_start|>user"]
    texts = ["".join(parts) for parts in product(fragments, repeat=3)]
    turns = [(role, text) for text in texts for role in ("assistant", text)]
    windows = collect_by_conversation(
        build_chat_windows(
            make_conversations_df(
                spark, [(1, n, *turn) for n, turn in enumerate(turns)]
            )
        )
    )[1]
    assert [
        turn for window in windows for turn in window.turns[window.n_repeated :]
    ] == turns
    assert [target for window in windows for target in window.targets] == texts


def test_handles_nulls_ties_duplicates_and_long_turns(spark):
    long_text = "word " * 200_000
    rows = [
        (1, None, "user", "last"),
        (1, 1, "assistant", None),
        (1, 0, "user", "b"),
        (1, 0, None, "a"),
    ]
    rows += [(1, 2, "assistant", long_text)] * 2 + [(None, 0, "user", "lost")]
    digests_df = compute_transcript_digests(
        build_chat_windows(make_conversations_df(spark, rows))
    )
    transcript = (
        "\na\nuser\nb\nassistant\n\n" + f"assistant\n{long_text}\n" * 2 + "user\nlast\n"
    )
    turns_hash, loss_hash = (
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, long_text * 2)
    )
    assert_rows_equal(
        digests_df.drop("formatted_chars"),
        [(1, 6, turns_hash, 2 * len(long_text), loss_hash)],
    )
    assert not any(
        keyword in get_executed_plan(digests_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_empty_input_returns_no_windows(spark):
    assert build_chat_windows(make_conversations_df(spark, [])).collect() == []
