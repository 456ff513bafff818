"""Named queries that run the corpus operators on a corpus directory with their production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.corpus import assign_fold
from starmart.llm.exact_dedup import find_exact_duplicates
from starmart.llm.language_id import fit_language_model, identify_languages
from starmart.llm.line_dedup import remove_repeated_lines
from starmart.llm.minhash import MinMaxHash
from starmart.llm.near_dedup import near_duplicates
from starmart.llm.nearest_neighbours import nearest_neighbours
from starmart.llm.packing import pack_documents
from starmart.llm.sentence_pieces import PieceModel, encode_texts
from starmart.llm.substring_dedup import remove_repeated_passages
from starmart.llm.tables import read_corpus_table
from starmart.llm.tokens import get_vocabulary_path
from starmart.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity_model, score_toxicity


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_held_out(fold=2, folds=4)
    predictions = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    model = PieceModel.load(model_path or get_vocabulary_path("piece_bpe_32k.model"))
    encoded = encode_texts(_read_documents(spark, data_dir), model)
    return encoded.select(
        "doc_id", F.array_size("ids").cast("bigint").alias("n_ids"), "ids", "round_trip"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours, among all other rows, of each embedding whose id is divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.where("vec_id % 50 = 0"), k=5)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and locate its toxic passages, excluding held-out labels from training."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_held_out(fold=0, folds=5)
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "passages"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and token id checksum."""
    packed = pack_documents(_read_documents(spark, data_dir), tokenizer_path)
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are within edit distance 1 of an earlier line in the corpus from each document."""
    return remove_repeated_lines(_read_documents(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest id in its cluster, linking texts that share 80% of their 4-word shingles."""
    return near_duplicates(
        _read_documents(spark, data_dir), MinMaxHash(shingle_words=4)
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents and return word counts and a digest of the remaining words."""
    cleaned = remove_repeated_passages(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    normalized_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(normalized_text), 256).alias("kept_sha256"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    groups = find_exact_duplicates(_read_documents(spark, data_dir))
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _is_held_out(fold: int, folds: int) -> Column:
    return assign_fold(F.col("doc_id"), folds) == fold
