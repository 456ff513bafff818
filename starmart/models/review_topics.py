"""Topic modelling of review messages with a mixture of unigrams.

Reviews are too short to estimate topic proportions, so each is assumed to have a single topic. The mixture is fitted
by annealed expectation maximization (Ueda and Nakano, 1998): topics start out similar and separate along the
strongest associations first. Each pass over the sparse document-term matrix runs on the executors. Feature hashing
includes every word while bounding the model size regardless of the vocabulary size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import is_provided, extract_unaccented_terms, sql_text
from starmart.runtime import materialize, ship_package

_NUM_HASH_BUCKETS = 1 << 18
_LABEL_TERMS = 10

# Topics count as separated once word assignments are halfway between uniform and a single topic per word. A few
# more passes let the rare words converge after the frequent ones.
_INVERSE_TEMPERATURE_SCHEDULE = 1.6 * 1.06 ** np.arange(36)
_REFINEMENT_PASSES = 3

# Additive smoothing, so that a rare word's topic depends on co-occurring words rather than on its initialization.
_PRIOR_WORD_COUNT = 0.5


def assign_dominant_topics(reviews: DataFrame, topics: int = 6) -> DataFrame:
    """Tag each commented review with its dominant ``topic``, that topic's top terms and its ``weight``.

    ``weight`` is the topic's probability for the review. A message containing only stop words gets no topic.
    """
    ship_package(reviews.sparkSession)
    stop_words = extract_unaccented_terms(
        sql_text(" ".join(StopWordsRemover.loadDefaultStopWords("portuguese")))
    )
    words = F.array_except(
        extract_unaccented_terms("review_comment_message"), stop_words
    ).alias("words")
    tokenized_df = reviews.where(is_provided("review_comment_message")).select(
        "order_id_nk", words
    )
    tokenized_df = materialize(
        tokenized_df.withColumn("slots", F.transform("words", _hash_bucket))
    )
    vocabulary = _get_top_word_per_bucket(tokenized_df)
    buckets = vocabulary["slot"].to_numpy()

    word_probs = np.sqrt(np.random.default_rng(0).random((len(buckets), topics)))
    separated_passes = 0
    for inverse_temperature in _INVERSE_TEMPERATURE_SCHEDULE:
        counts = _compute_topic_word_counts(
            tokenized_df, buckets, inverse_temperature * np.log(word_probs)
        )
        word_probs = (counts + _PRIOR_WORD_COUNT) / (counts + _PRIOR_WORD_COUNT).sum(
            axis=0
        )
        separated_passes += (
            counts.max(axis=1).sum() >= counts.sum() * (1 + 1 / topics) / 2
        )
        if separated_passes == _REFINEMENT_PASSES:
            break
    labels = [
        _build_topic_label(vocabulary["word"], excess_probs)
        for excess_probs in (word_probs - word_probs.mean(axis=1, keepdims=True)).T
    ]
    log_weights = inverse_temperature * np.log(word_probs)

    @F.arrow_udf("topic int, weight double")
    def predict_topic(review_buckets: pa.Array) -> pa.Array:
        topic_probs, _, _, lengths = _compute_topic_probabilities(
            review_buckets, buckets, log_weights
        )
        fields = [
            pa.array(topic_probs.argmax(axis=1), pa.int32()),
            pa.array(topic_probs.max(axis=1)),
        ]
        return pa.StructArray.from_arrays(
            fields, ["topic", "weight"], mask=pa.array(lengths == 0)
        )

    tagged_df = tokenized_df.select(
        "order_id_nk", predict_topic("slots").alias("best")
    ).select("order_id_nk", "best.*")
    return tagged_df.select(
        "order_id_nk",
        "topic",
        F.get(F.lit(labels), "topic").alias("topic_terms"),
        "weight",
    )


def _hash_bucket(word: Column) -> Column:
    return F.pmod(F.hash(word), _NUM_HASH_BUCKETS)


def _get_top_word_per_bucket(tokenized_df: DataFrame) -> pa.Table:
    counts = (
        tokenized_df.select(F.explode("words").alias("word")).groupBy("word").count()
    )
    top_words = counts.groupBy(_hash_bucket(F.col("word")).alias("slot")).agg(
        F.expr("max(struct(count, word)).word AS word")
    )
    return top_words.toArrow().sort_by("slot")


def _compute_topic_probabilities(
    review_buckets: pa.Array, buckets: np.ndarray, log_weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute each review's topic probabilities as the softmax of its words' mean ``log_weights``.

    Also return the review and word indices of the sparse document-term matrix, and each review's length.
    """
    lengths = pc.list_value_length(review_buckets).to_numpy()
    review_indices = pc.list_parent_indices(review_buckets).to_numpy()
    word_indices = np.searchsorted(buckets, review_buckets.flatten().to_numpy())
    logits = (
        _sum_by_group(review_indices, log_weights[word_indices], len(lengths))
        / np.maximum(lengths, 1)[:, None]
    )
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return (
        (exp_logits / exp_logits.sum(axis=1, keepdims=True)).round(9),
        review_indices,
        word_indices,
        lengths,
    )


def _compute_topic_word_counts(
    tokenized_df: DataFrame, buckets: np.ndarray, log_weights: np.ndarray
) -> np.ndarray:
    """Compute expected word counts per topic. Each review has a total weight of one, regardless of length."""
    topic_columns = [f"topic_{i}" for i in range(log_weights.shape[1])]

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros_like(log_weights)
        for batch in batches:
            topic_probs, review_indices, word_indices, lengths = (
                _compute_topic_probabilities(batch["slots"], buckets, log_weights)
            )
            counts += _sum_by_group(
                word_indices,
                topic_probs[review_indices] / lengths[review_indices, None],
                len(buckets),
            )
        is_nonzero = counts.any(axis=1)
        yield pa.record_batch(
            [buckets[is_nonzero], *counts[is_nonzero].T], ["slot", *topic_columns]
        )

    schema = ", ".join(["slot int", *(f"{name} double" for name in topic_columns)])
    partial_counts = tokenized_df.select("slots").mapInArrow(
        compute_partial_counts, schema
    )
    return np.column_stack(
        partial_counts.groupBy("slot")
        .sum(*topic_columns)
        .toArrow()
        .sort_by("slot")
        .columns[1:]
    )


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(group_ids, column, num_groups) for column in values.T]
    )


def _build_topic_label(words: pa.ChunkedArray, excess_probs: np.ndarray) -> str:
    """Build a label from the words whose probability in this topic most exceeds their mean across topics."""
    top_indices = (-excess_probs).argsort(kind="stable")[:_LABEL_TERMS]
    return " ".join(
        words.take(top_indices[excess_probs[top_indices].round(9) >= 0]).to_pylist()
    )
