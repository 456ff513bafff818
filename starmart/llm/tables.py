"""Read Parquet tables from a corpus directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored as ``<name>.parquet`` in a corpus directory.

    The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic), ``embeddings``
    (vec_id, embedding) and ``conversations`` (conv_id, turn, role, text).
    """
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
