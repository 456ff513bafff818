"""Language identification with a string kernel.

The blended-spectrum presence kernel counts the character n-grams, up to a maximum length, that two texts
share; it is normalized so that self-similarity is 1 (Ionescu, Popescu and Cahill, 2016). Kernel ridge
regression fits a one-vs-rest classifier per language in the span of a few landmark texts (the Nystroem
method). N-grams are hashed to a fixed number of features, which bounds the model size for any input.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.batches import (
    flatten,
    list_array,
    sizes_to_offsets,
    concat_ranges,
    struct_array,
    make_text_udf,
    compute_text_slices,
)
from starmart.llm.scratch import stored, materialize_with_total
from starmart.runtime import scratch_scope

UNDETERMINED = "und"

# Row and column indices are packed into 32 bits, so one sort deduplicates the n-grams of a whole block.
_FEATURE_HASH_BITS = 20
_BLOCK_ROWS = 64
_BLOCK_BYTES = 1 << 17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramPresenceMatrix:
    """A sparse binary matrix of texts by hashed n-grams, stored as concatenated ``columns`` and per-row ``sizes``."""

    columns: np.ndarray
    sizes: np.ndarray

    @classmethod
    def blocks(cls, texts: pa.Array, longest: int) -> Iterator[NgramPresenceMatrix]:
        """Yield a matrix per block of lower-cased texts, using n-grams of up to ``longest`` characters."""
        for text_slice in compute_text_slices(texts, _BLOCK_BYTES, _BLOCK_ROWS):
            padded = [
                f" {text or ''} "
                for text in pc.utf8_lower(texts[text_slice]).to_pylist()
            ]
            code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
            row_prefixes = (
                np.arange(len(padded) + 1, dtype=np.uint32) << _FEATURE_HASH_BITS
            )
            rows = np.repeat(row_prefixes[:-1], [len(text) for text in padded])
            hashes = np.ones(len(code_points) + 1, np.uint32)
            entries = []
            for offset in range(min(longest, len(code_points))):
                hashes = (
                    hashes[:-1] ^ (hashes[:-1] >> 15) ^ code_points[offset:]
                ) * _HASH_MULTIPLIER
                packed = rows[offset:] | (hashes >> (32 - _FEATURE_HASH_BITS))
                entries.append(packed[rows[offset:] == rows[: len(hashes)]])
            entries = np.sort(np.concatenate(entries))
            entries = entries[np.append(True, entries[1:] != entries[:-1])]
            yield cls(
                (entries % (1 << _FEATURE_HASH_BITS)).astype(np.int32),
                np.diff(np.searchsorted(entries, row_prefixes)),
            )

    def unit_rows(self, selected_columns: np.ndarray) -> np.ndarray:
        """L2-normalize the rows, then return ``selected_columns`` as a dense matrix."""
        column_positions = np.zeros(1 << _FEATURE_HASH_BITS, np.int32)
        column_positions[selected_columns] = np.arange(1, len(selected_columns) + 1)
        dense = np.zeros((len(self.sizes), len(selected_columns) + 1), np.float32)
        for row, columns in zip(
            dense, np.split(column_positions[self.columns], np.cumsum(self.sizes)[:-1])
        ):
            row[columns] = len(columns) ** -0.5
        return dense[:, 1:]

    def used_columns(self) -> np.ndarray:
        is_used = np.zeros(1 << _FEATURE_HASH_BITS, bool)
        is_used[self.columns] = True
        return np.flatnonzero(is_used)

    def row_blocks(self) -> Iterator[NgramPresenceMatrix]:
        starts = sizes_to_offsets(self.sizes)[:-1]
        for first_row in range(0, len(self.sizes), _BLOCK_ROWS):
            rows = slice(first_row, first_row + _BLOCK_ROWS)
            yield NgramPresenceMatrix(
                self.columns[concat_ranges(starts[rows], self.sizes[rows])],
                self.sizes[rows],
            )

    def kernel(self, other: NgramPresenceMatrix) -> np.ndarray:
        """Compute the kernel matrix between these texts and those in ``other``."""
        kernel_blocks = []
        other_blocks = list(other.row_blocks())
        for block in self.row_blocks():
            used_columns = block.used_columns()
            rows = block.unit_rows(used_columns)
            kernel_blocks.append(
                [
                    rows @ other_block.unit_rows(used_columns).T
                    for other_block in other_blocks
                ]
            )
        return np.block(kernel_blocks).astype(float)


@dataclass(frozen=True)
class LanguageModel:
    """Fitted one-vs-rest classifiers, one per language.

    A text's scores are (presence x landmarks') x coefficients. The product of the last two factors is precomputed
    as a row of ``weights`` for each of the landmarks' ``columns``, so scoring takes one matrix product per block.
    """

    languages: list[str]
    longest: int
    columns: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the highest-scoring language for each text, with its score clipped to [0, 1]."""
        scores = []
        for block in NgramPresenceMatrix.blocks(texts, self.longest):
            is_used = np.isin(self.columns, block.used_columns(), kind="table")
            scores.append(
                block.unit_rows(self.columns[is_used]) @ self.weights[is_used]
            )
        scores = np.vstack(scores)
        is_valid = texts.is_valid()
        return struct_array(
            lang_pred=pc.if_else(
                is_valid,
                pa.array(self.languages).take(scores.argmax(axis=1)),
                UNDETERMINED,
            ),
            score=pc.if_else(is_valid, scores.max(axis=1).clip(0, 1).round(6), 0.0),
        )


def fit_language_model(
    labelled_docs: DataFrame,
    max_texts: int = 8000,
    max_landmarks: int = 256,
    longest: int = 4,
    ridge_penalty: float = 0.01,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang`` from at most ``max_texts`` full texts, roughly balanced by language.

    Texts are deduplicated and sampled by hash. Rows with no language or no letters are ignored; if none
    remain, the model always predicts ``und``. Every language needs a landmark, so having more languages than
    ``max_landmarks`` raises ``ValueError``. A few dozen landmarks per language work best.
    """
    with scratch_scope():
        sample = stored(
            _sample_training_data(labelled_docs, max_texts, max_landmarks, longest)
        )
        landmark_rows = sample.orderBy("draw", "lang").limit(max_landmarks).toArrow()
        if not landmark_rows.num_rows:
            return LanguageModel(
                [UNDETERMINED], longest, np.zeros(0, np.int64), np.zeros((0, 1))
            )
        landmarks = NgramPresenceMatrix(*flatten(landmark_rows["columns"]))
        languages = sorted(set(landmark_rows["lang"].to_pylist()))
        gram, moments = _compute_normal_equations(sample, landmarks, languages)
    coefficients = np.linalg.lstsq(
        gram + ridge_penalty * landmarks.kernel(landmarks), moments, rcond=1e-12
    )[0]
    columns = landmarks.used_columns()
    coefficient_blocks = np.split(
        coefficients, range(_BLOCK_ROWS, len(coefficients), _BLOCK_ROWS)
    )
    weights = sum(
        block.unit_rows(columns).T @ coefs
        for block, coefs in zip(landmarks.row_blocks(), coefficient_blocks)
    )
    return LanguageModel(languages, longest, columns, weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the language ``lang_pred`` of each full text and a ``score`` in [0, 1], without a shuffle.

    Texts that are null or have no letters get ``und`` and 0. Ties are broken by language name. Rows are
    scored independently, regardless of ID and without deduplication. Other columns are ignored, and empty
    input gives an empty result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    predict_udf = make_text_udf(
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
    )
    text = F.col("text").cast("string")
    return docs.select(
        "doc_id", predict_udf(F.when(_has_letter(text), text)).alias("best")
    ).select("doc_id", "best.*")


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _sample_training_data(
    labelled_docs: DataFrame, max_texts: int, max_languages: int, longest: int
) -> DataFrame:
    """Return a stratified sample with ``lang``, ``draw`` (1-based rank per language) and n-gram ``columns``."""
    valid_docs = labelled_docs.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    )
    valid_docs = valid_docs.where(
        F.col("lang").isNotNull() & _has_letter(F.col("text"))
    ).withColumn("lot", F.xxhash64("text"))
    text_hashes = stored(valid_docs.select("lang", "lot").distinct())
    language_counts, num_languages = materialize_with_total(
        text_hashes.groupBy("lang").count()
    )
    if num_languages > max_languages:
        raise ValueError(
            f"{num_languages} languages need at least as many landmarks, not {max_languages}"
        )
    # Approximate the rank as the normalized hash times the language's text count, avoiding a per-language sort.
    approx_rank = (F.col("lot") / 2.0**64 + 0.5) * (F.col("count") - 1)
    sampled_hashes = (
        text_hashes.join(F.broadcast(language_counts), "lang")
        .orderBy(approx_rank, "lang")
        .limit(max_texts)
        .select("lang", "lot")
    )
    ranked_hashes = sampled_hashes.withColumn(
        "draw", F.row_number().over(Window.partitionBy("lang").orderBy("lot"))
    )
    sampled_docs = valid_docs.join(F.broadcast(stored(ranked_hashes)), ["lang", "lot"])

    def extract_ngram_columns(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                list_array(block.columns, block.sizes)
                for block in NgramPresenceMatrix.blocks(texts, longest)
            ]
        )

    texts = sampled_docs.groupBy("lang", "draw").agg(F.min("text").alias("text"))
    return texts.select(
        "lang",
        "draw",
        make_text_udf(extract_ngram_columns, "array<int>")("text").alias("columns"),
    )


def _compute_normal_equations(
    sample: DataFrame, landmarks: NgramPresenceMatrix, languages: list[str]
) -> list[np.ndarray]:
    """Compute K'K and K'Y, where K is the sample-by-landmark kernel matrix and Y holds the one-vs-rest targets."""
    broadcast_landmarks = sample.sparkSession.sparkContext.broadcast(landmarks)
    num_landmarks = len(landmarks.sizes)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kernel = NgramPresenceMatrix(*flatten(batch["columns"])).kernel(
                broadcast_landmarks.value
            )
            targets = np.eye(len(languages))[
                pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            ]
            sums = kernel.T @ np.hstack([kernel, targets])
            rows = list_array(sums.ravel(), np.full(num_landmarks, sums.shape[1]))
            yield pa.record_batch({"landmark": np.arange(num_landmarks), "sums": rows})

    def merge_partial_sums(key: tuple, partials: pa.Table) -> pa.Table:
        sums = flatten(partials["sums"])[0].reshape(partials.num_rows, -1).sum(axis=0)
        return pa.table({"landmark": pa.array(key), "sums": [sums]})

    schema = "landmark long, sums array<double>"
    totals = (
        sample.mapInArrow(compute_partial_sums, schema)
        .groupBy("landmark")
        .applyInArrow(merge_partial_sums, schema)
        .toArrow()
    )
    return np.hsplit(
        flatten(totals.sort_by("landmark")["sums"])[0].reshape(num_landmarks, -1),
        [num_landmarks],
    )
