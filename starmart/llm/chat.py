"""Format conversations as training windows under a token budget, using only DataFrame functions.

Each turn is rendered as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline. Text is escaped
with an extra backslash between ``<`` and ``|``, which prevents special token injection and is reversible.

Prefix sums give each turn's token offsets within its conversation. Sliding frames, sized to the budget minus the
system turn, overlap by the history limit, and a window holds the turns fully contained in its frame. A turn is
new in its first window and repeated as history in the next; a turn that fits no frame gets its own window.
Window assignment thus follows from each turn's start and end offsets, so no task needs a whole conversation.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.scratch import stored
from starmart.operators.joins import lookup_join
from starmart.operators.skew import detect_hot_keys
from starmart.operators.windows import SplitWindow

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# Per-turn overhead: two special tokens, the role and two newlines.
TEMPLATE_TOKENS = 5

_TURN_ORDER = ["unnumbered", "turn", "role", "text"]


def estimated_tokens(text: Column) -> Column:
    """Estimate the token count: one per six letters of a word, per three digits and per other non-space character."""
    return F.regexp_count(text, F.lit(r"\p{L}{1,6}|\p{N}{1,3}|\S"))


def escape(text: Column) -> Column:
    """Escape ``text`` so that it contains no ``<|`` sequence."""
    return F.regexp_replace(text, r"<(?=\\*\|)", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse ``escape``."""
    return F.regexp_replace(text, r"<\\(?=\\*\|)", "<")


def build_chat_windows(
    conversations: DataFrame,
    token_budget: int = 2048,
    max_history_tokens: int = 512,
    count_tokens: Callable[[Column], Column] = estimated_tokens,
) -> DataFrame:
    """Format ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``) as windows of whole turns.

    Returns ``conv_id``, an ascending ``window`` number, the formatted ``text``, ``n_tokens``, ``n_repeated`` and
    ``loss_spans``. The first ``n_repeated`` turns are repeated from earlier windows: the conversation's opening
    system turn, plus at most ``max_history_tokens`` of history. The spans (zero-based ``start`` and ``length``, in
    code points) cover the text of non-repeated assistant turns, so each is a training target exactly once.

    Text is never truncated, so a window exceeds ``token_budget`` if its only new turn plus the system turn does.
    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows count as separate turns. Rows with a null ``conv_id`` are dropped, other columns are ignored,
    and empty input produces no windows.
    """
    turns = conversations.where(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        *(
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in ("role", "text")
        ),
    )
    token_count = (count_tokens(escape(F.col("text"))) + TEMPLATE_TOKENS).cast("bigint")
    first_turns = (
        turns.groupBy("conv_id")
        .agg(F.min(F.struct(*_TURN_ORDER)).alias("first"))
        .select("conv_id", "first.*")
    )
    system_turns = first_turns.where("role = 'system'").select(
        "conv_id", _format_turn(token_count, F.lit(True)).alias("system")
    )

    ordered_turns = SplitWindow.over(
        turns.withColumn("tokens", token_count), ["conv_id"], _TURN_ORDER
    )
    with_offsets = (
        ordered_turns.with_running_sum("end", "tokens")
        .with_next("next_tokens", "tokens")
        .result()
    )
    with_system = lookup_join(
        with_offsets,
        stored(system_turns),
        ["conv_id"],
        hot=detect_hot_keys(turns, ["conv_id"]),
    )
    assignments = _assign_windows(with_system, token_budget, max_history_tokens)

    entry = F.struct(
        "end", _format_turn(F.col("tokens"), F.col("repeated")).alias("turn")
    )
    windows = assignments.groupBy("conv_id", "window").agg(
        F.sort_array(F.collect_list(entry))["turn"].alias("turns"),
        F.first(F.when(F.col("window") > 0, F.col("system"))).alias("system"),
        F.bool_and("repeated").alias("nothing_new"),
    )
    all_turns = F.array_compact(F.array_prepend("turns", F.col("system")))
    return (
        windows.where("NOT nothing_new")
        .withColumn("turns", all_turns)
        .select(
            "conv_id",
            "window",
            F.array_join("turns.written", "").alias("text"),
            F.aggregate(
                "turns.tokens", F.lit(0).cast("bigint"), lambda acc, x: acc + x
            ).alias("n_tokens"),
            F.size(F.filter("turns", lambda turn: turn["repeated"])).alias(
                "n_repeated"
            ),
            _compute_loss_spans(F.col("turns")).alias("loss_spans"),
        )
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text back into an array of (``role``, ``text``) turns."""

    def parse_turn(turn: Column) -> Column:
        role_and_text = F.split(F.substr(turn, F.lit(len(TURN_START) + 1)), "\n", 2)
        return F.struct(
            F.url_decode(role_and_text[0]).alias("role"),
            unescape(role_and_text[1]).alias("text"),
        )

    return F.transform(
        F.array_remove(F.split(text, re.escape(TURN_END)), ""), parse_turn
    )


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Extract the unescaped text of each loss span in a window."""
    return F.transform(
        loss_spans,
        lambda span: unescape(F.substr(text, span["start"] + 1, span["length"])),
    )


def compute_transcript_digests(windows: DataFrame) -> DataFrame:
    """Compute per-conversation checksums of the parsed turns and loss targets to audit ``build_chat_windows``.

    Returns ``conv_id``, ``n_turns``, the SHA-256 of all turns' roles and texts (each followed by a newline), the
    length and SHA-256 of all targets, and ``formatted_chars``. SHA-256 does not support partial aggregation, so
    unlike formatting, this requires each conversation to fit in a single row.
    """
    parsed = windows.withColumn("turns", parse_turns(F.col("text")))
    new_turns = F.filter("turns", lambda _, index: index >= F.col("n_repeated"))
    lines = F.transform(
        new_turns,
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    window_entry = F.struct(
        "window",
        lines.alias("turns"),
        extract_loss_texts(F.col("text"), F.col("loss_spans")).alias("targets"),
    )
    conversations = parsed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(window_entry)).alias("parts"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    turns = F.flatten("parts.turns")
    targets = F.array_join(F.flatten("parts.targets"), "")
    return conversations.select(
        "conv_id",
        F.size(turns).cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length(targets).cast("bigint").alias("loss_chars"),
        F.sha2(targets, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _format_turn(token_count: Column, is_repeated: Column) -> Column:
    """Apply the chat template to a turn, recording its text length if it is a training target."""
    text = escape(F.col("text"))
    return F.struct(
        F.concat(
            F.lit(TURN_START), F.url_encode("role"), F.lit("\n"), text, F.lit(TURN_END)
        ).alias("written"),
        token_count.alias("tokens"),
        is_repeated.alias("repeated"),
        F.when((F.col("role") == "assistant") & ~is_repeated, F.length(text)).alias(
            "target_length"
        ),
    )


def _assign_windows(
    turns: DataFrame, token_budget: int, max_history_tokens: int
) -> DataFrame:
    """Explode each turn into one row per ``window`` that contains it.

    Frame k maps to window 2k. Odd-numbered windows are for single turns that fit no frame.
    """
    system_tokens = F.coalesce("system.tokens", F.lit(0))
    frame_size = F.greatest(token_budget - system_tokens, F.lit(1))
    stride = frame_size - F.least(F.lit(max_history_tokens), F.floor(frame_size / 2))
    start = F.col("end") - F.col("tokens") - system_tokens
    end = F.col("end") - system_tokens

    def find_first_window(start: Column, end: Column) -> Column:
        frame = F.greatest(F.ceil((end - frame_size) / stride), F.lit(0))
        return 2 * frame - ((frame > 0) & (start < frame * stride)).cast("int")

    first_window = find_first_window(start, end)
    next_turn_window = find_first_window(end, end + F.col("next_tokens"))
    in_next_frame = start >= (F.ceil(first_window / 2) + 1) * stride
    fits_next_odd_window = (next_turn_window % 2 == 1) & (
        F.col("tokens")
        <= F.least(F.lit(max_history_tokens), frame_size - F.col("next_tokens"))
    )
    windows = F.array(
        first_window,
        F.when(in_next_frame, first_window + 2),
        F.when(fits_next_odd_window, next_turn_window),
    )
    assignments = turns.select(
        "*", F.posexplode(windows).alias("seat", "window")
    ).where("window IS NOT NULL")
    return assignments.withColumn("repeated", F.col("seat") > 0)


def _compute_loss_spans(turns: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        end = acc["end"] + F.length(turn["written"])
        length = turn["target_length"]
        span = F.struct(
            (end - len(TURN_END) - length).alias("start"), length.alias("length")
        )
        spans = F.when(length.isNull(), acc["spans"]).otherwise(
            F.array_append(acc["spans"], span)
        )
        return F.struct(end.alias("end"), spans.alias("spans"))

    initial_state = F.struct(
        F.lit(0).alias("end"),
        F.array().cast("array<struct<start: int, length: int>>").alias("spans"),
    )
    return F.aggregate(turns, initial_state, accumulate_spans)["spans"]
