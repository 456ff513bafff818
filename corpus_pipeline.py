"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last preserve
their input columns, whatever their names. Null and empty texts are treated as non-toxic and as duplicates of one
another, and are packed as an end token. Rows with a null id are dropped, and the rest are deduplicated by id.
Texts may have any length, and empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.corpus import deduplicate_by_key
from starmart.llm.exact_dedup import find_exact_duplicates
from starmart.llm.near_dedup import near_duplicates
from starmart.llm.packing import pack_documents, assemble_sequences
from starmart.llm.scratch import IterationState
from starmart.llm.substring_dedup import remove_repeated_passages
from starmart.llm.tables import read_corpus_table
from starmart.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity_model
from starmart.session import build_session


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table in ``sf_dir``."""
    docs = deduplicate_by_key(docs)
    model = fit_toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return docs.where(
        model.assessment(spark, F.col("text"))["score"] < TOXICITY_THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents with identical text, keeping the one with the largest id."""
    return _filter_kept_documents(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents that share 80% of their 5-word shingles and keep the smallest id in each cluster."""
    return _filter_kept_documents(docs, near_duplicates(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that also occur in a document with a smaller id, and update ``n_chars``."""
    cleaned = remove_repeated_passages(docs, counts=False)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each document chunk, with its position in a 4,096-token sequence."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each stage's output to Parquet."""
    docs, state = read_corpus_table(spark, sf_dir, "documents"), IterationState()
    for _, stage in STAGES:
        docs, _ = state.next(lambda: stage(spark, docs, sf_dir))
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    """Turn a corpus folder into packed training sequences."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    options = parser.parse_args(arguments)
    assemble_sequences(
        run(build_session("corpus-pipeline"), options.data)
    ).write.parquet(options.output)


def _filter_kept_documents(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    kept_ids = dedup_results.where("kept").select(F.col("doc_id").alias("kept_id"))
    docs = deduplicate_by_key(docs)
    return docs.join(kept_ids, docs["doc_id"] == kept_ids["kept_id"], "left_semi")


if __name__ == "__main__":
    main()
