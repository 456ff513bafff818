"""Helpers for building small test corpora. All texts defined here are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Rows = list[tuple[int | None, str | None]]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "anchor",
        "block",
        "cell",
        "component_id",
        "copies",
        "cut",
        "digest",
        "doc",
        "end",
        "ids",
        "keep_id",
        "kept",
    ),
    *(
        "kept_id",
        "length",
        "line",
        "n_words",
        "node",
        "piece",
        "row",
        "score",
        "shard",
        "start",
        "starts",
        "tokens",
    ),
    *("toxic", "vector", "assessment", "window", "with.dot", "_salt"),
)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition DataFrame of ``doc_id`` and ``text``, plus extra columns to expose name collisions."""
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return with_conflicting_columns(
        spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))


def make_edge_case_rows(first_id: int = 9000) -> Rows:
    """Return null, empty, blank and very long texts, a null ID, a duplicate row and an ID with conflicting texts."""
    long_text = generate_random_text(random.Random(first_id), 200_000)
    texts = [None, None, "", " \t\r\n", "one", "one", "😀 naïve x\x00y", long_text]
    rows: Rows = list(enumerate(texts, first_id))
    duplicate_id = first_id + len(texts)
    conflicting_id = first_id + len(texts) + 1
    return [
        *rows,
        (None, "no id"),
        *[(duplicate_id, "the same row twice")] * 2,
        (conflicting_id, "a"),
        (conflicting_id, "b"),
    ]


def texts_by_id(rows: Rows) -> dict[int, str]:
    """Map each non-null ID, in ascending order, to its lexicographically largest text, treating null text as empty."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def load_sample_rows(data_dir: str) -> Rows:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def generate_random_text(
    rng: random.Random, num_words: int, vocabulary: int = 5000
) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
