"""Document ID handling shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content_column: str = "text"
) -> DataFrame:
    """Deduplicate ``df`` by ``key``, keeping the row with the greatest ``content_column`` value.

    Rows with a null key are dropped. The initial check for duplicates shuffles only the keys.
    """
    valid_df = df.where(F.col(key).isNotNull())
    duplicate_keys = (
        valid_df.groupBy(key).agg(F.count("*").alias("copies")).where("copies > 1")
    )
    if not duplicate_keys.count():
        return valid_df
    row_struct = F.struct(valid_df["*"])
    max_row = F.max_by(row_struct, F.struct(content_column, F.to_json(row_struct)))
    return valid_df.groupBy(key).agg(max_row.alias("row")).select("row.*")


def prepare_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, apply ``deduplicate_by_key`` and replace null text with an empty string."""
    texts = deduplicate_by_key(
        docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    )
    return texts.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join ``results`` on ``doc_id``, nesting the document columns in a ``doc`` struct to avoid name collisions."""
    return docs.select("doc_id", F.struct(docs["*"]).alias("doc")).join(
        results, "doc_id", "left"
    )


def assign_fold(doc_id: Column, num_folds: int) -> Column:
    """Hash the document ID to a deterministic fold in ``[0, num_folds)`` for holdout splits."""
    return F.crc32(doc_id.cast("string").cast("binary")) % num_folds
