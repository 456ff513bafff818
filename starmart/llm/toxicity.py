"""Score the toxicity of a text from its maximal-scoring passages.

Token log-odds are learned from labelled documents, and a linear scan finds every maximal-scoring passage. In clean
text of n words, about K n exp(-lambda s) passages reach a score s by chance (Karlin and Altschul, 1990). This
E-value makes long and short texts comparable. A passage is significant if its E-value is below a threshold, and a
text's evidence sums the margins by which its significant passages clear that threshold, on a log scale.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.batches import (
    flatten,
    list_array,
    map_text_batches,
    sizes_to_offsets,
    sizes_to_group_indices,
    struct_array,
    make_text_udf,
)
from starmart.llm.scratch import stored
from starmart.llm.toxic_lexicon import (
    STEM_LENGTHS,
    TOKEN_COST,
    Lexicon,
    log_odds_lower_bound,
    extract_distinct_tokens,
)
from starmart.llm.words import fingerprint_shingles
from starmart.runtime import scratch_scope

TOXICITY_THRESHOLD = 0.5

_NUM_FOLDS = 4
_ASSESSMENT_SCHEMA = "score double, passages array<struct<start: long, end: long, score: double, e_value: double>>"


@dataclass(frozen=True)
class Calibration:
    """Parameters of the extreme-value null distribution (``rate`` is K, ``decay`` is lambda) and the logistic link."""

    rate: float = 1.0
    decay: float = 1.0
    significance: float = 0.05
    slope: float = 0.0
    intercept: float = -5.0

    def log_e_values(self, scores: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Return the log of the expected number of passages reaching ``scores`` in clean texts of the given lengths."""
        return np.log(self.rate * word_counts) - self.decay * scores

    def evidence(
        self, scores: np.ndarray, passage_counts: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute each text's evidence from the flattened passage ``scores`` and its passage and word counts."""
        doc_indices = sizes_to_group_indices(passage_counts)
        margins = math.log(self.significance) - self.log_e_values(
            scores, word_counts[doc_indices]
        )
        return np.log1p(
            np.bincount(doc_indices, margins.clip(min=0), len(passage_counts))
        )

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.intercept - self.slope * evidence))


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon with its calibration."""

    lexicon: Lexicon
    calibration: Calibration

    def assess(self, texts: pa.Array) -> pa.StructArray:
        """Return the ``score`` and the significant ``passages`` of each text."""
        word_counts, passage_counts, (starts, ends, scores) = _scan_passages(
            self.lexicon, texts
        )
        doc_indices = sizes_to_group_indices(passage_counts)
        e_values = np.exp(
            self.calibration.log_e_values(scores, word_counts[doc_indices])
        )
        passages = struct_array(
            start=starts.astype(int),
            end=ends.astype(int),
            score=scores,
            e_value=e_values,
        )
        is_significant = e_values < self.calibration.significance
        return struct_array(
            score=self.calibration.probability(
                self.calibration.evidence(scores, passage_counts, word_counts)
            ),
            passages=list_array(
                passages.filter(is_significant),
                np.bincount(doc_indices[is_significant], None, len(texts)),
            ),
        )

    def assessment(self, spark: SparkSession, text: Column) -> Column:
        """Broadcast the model and apply ``assess`` to ``text``, returning a struct column."""
        broadcast_model = spark.sparkContext.broadcast(self)
        return make_text_udf(
            lambda texts: broadcast_model.value.assess(texts), _ASSESSMENT_SCHEMA
        )(text.cast("string"))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and the significant ``passages`` of each full text, without a shuffle.

    Each passage has ``start`` and ``end`` word offsets, a ``score`` and an ``e_value``. Texts with no significant
    passages, including null and empty texts, get the minimum score. Rows are scored independently, regardless of
    their ids or duplicates. Other columns are ignored, and empty input gives an empty result.
    """
    assessment = model.assessment(docs.sparkSession, F.col("text"))
    return docs.select("doc_id", assessment.alias("assessment")).select(
        "doc_id", "assessment.*"
    )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_labels: int = 40_000
) -> ToxicityModel:
    """Train on the full texts of at most ``max_labels`` documents in ``labels`` (``doc_id``, ``toxic``).

    Documents are sampled by hash. Null labels and ids are ignored, and a document with several labels is toxic if
    any of them is. The calibration is fitted on out-of-fold scores. Without examples of both classes, the model
    classifies nothing as toxic.
    """
    with scratch_scope():
        sample = _sample_training_data(docs, labels, max_labels)
        feature_counts = stored(_count_feature_occurrences(sample))
        class_totals = feature_counts.agg(
            *(F.sum(_sum_over_folds(label)) for label in ("toxic", "clean"))
        ).first()
        if not all(class_totals):
            return ToxicityModel(
                Lexicon(pa.array([], pa.string()), np.zeros(0)), Calibration()
            )
        toxic_share = class_totals[0] / sum(class_totals)
        selected_features = _select_informative_features(feature_counts, toxic_share)
        out_of_fold_lexicons = [
            _build_lexicon(selected_features, toxic_share, without_fold=fold)
            for fold in range(_NUM_FOLDS)
        ]
        return ToxicityModel(
            _build_lexicon(selected_features, toxic_share),
            _fit_calibration(sample, out_of_fold_lexicons),
        )


def _scan_passages(
    lexicon: Lexicon, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word and passage counts per text, and the starts, ends and scores of all passages."""
    scans = list(lexicon.passages(texts))
    passages = (
        np.array(
            [passage for _, doc_passages in scans for passage in doc_passages], float
        )
        .reshape(-1, 3)
        .T
    )
    return (
        np.array([word_count for word_count, _ in scans], int),
        np.array([len(doc_passages) for _, doc_passages in scans], int),
        passages,
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_labels: int
) -> DataFrame:
    """Sample the training documents and return their ``text``, ``toxic`` and ``fold``.

    Each class is deduplicated by minimum shingle hash, which near-duplicates usually share. Otherwise every rare
    word in a heavily duplicated toxic text would look toxic.
    """
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_labels)
    )
    labelled_docs = docs.select("doc_id", F.col("text").cast("string")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    hashed_docs = labelled_docs.withColumn(
        "family", make_text_udf(_compute_min_shingles, "long")("text")
    )
    deduplicated = hashed_docs.groupBy("family", "toxic").agg(
        F.min("text").alias("text")
    )
    return stored(
        deduplicated.select("text", "toxic", F.pmod("family", _NUM_FOLDS).alias("fold"))
    )


def _compute_min_shingles(texts: pa.Array) -> pa.Array:
    shingles, shingle_counts = fingerprint_shingles(texts, 3)
    min_hashes = np.zeros(len(texts), np.int64)
    min_hashes[shingle_counts > 0] = np.minimum.reduceat(
        shingles.view(np.int64),
        sizes_to_offsets(shingle_counts)[:-1][shingle_counts > 0],
    )
    return pa.array(min_hashes)


def _get_count_column_names(*labels: str) -> list[str]:
    return [f"{label}_{fold}" for label in labels for fold in range(_NUM_FOLDS)]


def _sum_over_folds(label: str) -> Column:
    return sum(F.col(name) for name in _get_count_column_names(label))


def _count_feature_occurrences(sample: DataFrame) -> DataFrame:
    """Count the occurrences of each ``feature`` by class and fold. A token counts once per text that contains it."""
    count_columns = _get_count_column_names("clean", "toxic")

    def count_tokens(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens, token_indices, word_counts = extract_distinct_tokens(batch["text"])
        token_indices, doc_indices = np.divmod(
            pc.unique(
                token_indices.astype(int) * len(word_counts)
                + sizes_to_group_indices(word_counts)
            ).to_numpy(),
            len(word_counts),
        )
        column_indices = (
            batch["toxic"].to_numpy(zero_copy_only=False) * _NUM_FOLDS
            + batch["fold"].to_numpy()
        )
        counts = np.bincount(
            column_indices[doc_indices] * len(tokens) + token_indices,
            minlength=len(count_columns) * len(tokens),
        )
        return pa.record_batch(
            [tokens, *counts.reshape(len(count_columns), -1)], ["token", *count_columns]
        )

    sum_exprs = [F.sum(name).alias(name) for name in count_columns]
    schema = ", ".join(["token string", *(f"{name} long" for name in count_columns)])
    token_counts = (
        map_text_batches(sample, count_tokens, schema, size=4 << 20)
        .groupBy("token")
        .agg(*sum_exprs)
    )
    return (
        token_counts.withColumn("feature", F.explode(_extract_token_features("token")))
        .groupBy("feature")
        .agg(*sum_exprs)
    )


def _extract_token_features(token_column: str) -> Column:
    return F.array_distinct(
        F.array(
            token_column,
            *(F.substring(token_column, 1, length) for length in STEM_LENGTHS),
        )
    )


def _select_informative_features(
    feature_counts: DataFrame, toxic_share: float
) -> pa.Table:
    """Select features that score above 0, plus longer features that have them as a stem and may be exceptions."""
    log_odds = log_odds_lower_bound(
        _sum_over_folds("toxic"), _sum_over_folds("clean"), toxic_share, F.log, F.sqrt
    )
    positive_stems = feature_counts.where(log_odds > TOKEN_COST).select(
        F.col("feature").alias("stem")
    )
    feature_stems = feature_counts.withColumn(
        "stem", F.explode(_extract_token_features("feature"))
    )
    return (
        feature_stems.join(stored(positive_stems), "stem", "left_semi")
        .drop("stem")
        .distinct()
        .toArrow()
        .sort_by("feature")
    )


def _build_lexicon(
    feature_counts: pa.Table, toxic_share: float, without_fold: int | None = None
) -> Lexicon:
    """Build a lexicon of features that score above 0, plus exceptions that occur mostly in clean texts."""
    folds = [fold for fold in range(_NUM_FOLDS) if fold != without_fold]
    toxic_counts, clean_counts = (
        sum(feature_counts[f"{label}_{fold}"].to_numpy() for fold in folds)
        for label in ("toxic", "clean")
    )
    log_odds = log_odds_lower_bound(
        toxic_counts, clean_counts, toxic_share, np.log, np.sqrt
    )
    keep_mask = (log_odds > TOKEN_COST) | (clean_counts > toxic_counts)
    return Lexicon(
        feature_counts["feature"].combine_chunks().filter(keep_mask),
        log_odds[keep_mask].clip(min=0),
    )


def _fit_calibration(
    sample: DataFrame, out_of_fold_lexicons: list[Lexicon]
) -> Calibration:
    """Fit the null distribution of passage scores on the clean texts, then the logistic link on all texts."""
    broadcast_lexicons = sample.sparkSession.sparkContext.broadcast(
        out_of_fold_lexicons
    )

    def score_out_of_fold(batch: pa.RecordBatch) -> pa.RecordBatch:
        fold_results = []
        for fold, lexicon in enumerate(broadcast_lexicons.value):
            fold_batch = batch.filter(pc.equal(batch["fold"], fold))
            word_counts, passage_counts, (_, _, scores) = _scan_passages(
                lexicon, fold_batch["text"]
            )
            fold_results.append(
                pa.record_batch(
                    {
                        "toxic": fold_batch["toxic"],
                        "words": word_counts,
                        "scores": list_array(scores, passage_counts),
                    }
                )
            )
        return pa.concat_batches(fold_results)

    scored = map_text_batches(
        sample, score_out_of_fold, "toxic boolean, words long, scores array<double>"
    ).toArrow()
    is_toxic, word_counts, (scores, passage_counts) = (
        scored["toxic"].to_numpy(),
        scored["words"].to_numpy(),
        flatten(scored["scores"]),
    )
    # Add one pseudo-observation with score 1 to keep both estimates finite.
    clean_scores = np.append(
        scores[~is_toxic[sizes_to_group_indices(passage_counts)]], 1.0
    )
    null_model = Calibration(
        rate=len(clean_scores) / (word_counts[~is_toxic].sum() + 1),
        decay=len(clean_scores) / math.fsum(clean_scores),
    )
    intercept, slope = _fit_logistic_regression(
        null_model.evidence(scores, passage_counts, word_counts), is_toxic
    )
    return replace(null_model, slope=slope, intercept=intercept)


def _fit_logistic_regression(
    evidence: np.ndarray, is_toxic: np.ndarray, l2_penalty: float = 0.1
) -> np.ndarray:
    """Fit the intercept and slope by Newton's method. The L2 penalty keeps them finite if the classes are separable."""
    design_matrix = np.column_stack([np.ones_like(evidence), evidence])
    weights = np.zeros(2)
    for _ in range(50):
        predicted = 1 / (1 + np.exp(-design_matrix @ weights))
        hessian = (
            design_matrix.T * predicted * (1 - predicted)
        ) @ design_matrix + l2_penalty * np.eye(2)
        weights -= np.linalg.solve(
            hessian, design_matrix.T @ (predicted - is_toxic) + l2_penalty * weights
        )
    return weights.round(6)
