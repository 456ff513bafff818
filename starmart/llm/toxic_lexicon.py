"""Token-level toxicity scoring and maximal-scoring passage search."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.batches import sizes_to_offsets
from starmart.llm.words import split_words

# A token's features are the token itself and its prefixes of these lengths, which generalize to unseen inflections.
STEM_LENGTHS = (3, 4, 5, 6)
_TOKEN_END = " "

# Dirichlet prior pseudocount added to every feature, split between the classes in their corpus-wide proportions.
PRIOR_PSEUDOCOUNT = 4.0

# Per-token penalty, so that the cumulative score of ordinary text decreases and high scores stay local.
TOKEN_COST = 1.0


class Passage(NamedTuple):
    """A word range from ``start`` to ``end`` (exclusive) and the sum of its word scores."""

    start: int
    end: int
    score: float


def extract_distinct_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct tokens, each word's token index (flattened across texts), and the word count per text.

    A token is a lowercased word with surrounding punctuation and symbols stripped (unless nothing would remain),
    followed by an end marker.
    """
    words, word_counts = split_words(pc.utf8_lower(texts))
    words = words.dictionary_encode()
    is_punctuated = pc.invert(pc.utf8_is_alnum(words.dictionary))
    trimmed = pc.replace_substring_regex(
        words.dictionary.filter(is_punctuated), r"^[\pP\pS]+|[\pP\pS]+$", ""
    )
    normalized = pc.replace_with_mask(words.dictionary, is_punctuated, trimmed)
    normalized = pc.if_else(pc.equal(normalized, ""), words.dictionary, normalized)
    tokens = pc.binary_join_element_wise(normalized, "", _TOKEN_END).dictionary_encode()
    return (
        tokens.dictionary,
        tokens.indices.to_numpy()[words.indices.to_numpy()],
        word_counts,
    )


def log_odds_lower_bound(toxic_counts, clean_counts, toxic_share: float, log, sqrt):
    """Return a feature's log-odds ratio under the Dirichlet prior (Monroe et al., 2008), minus its standard error.

    ``toxic_counts`` and ``clean_counts`` are NumPy arrays or Spark columns; pass the matching ``log`` and ``sqrt``.
    """
    toxic_counts = toxic_counts + PRIOR_PSEUDOCOUNT * toxic_share
    clean_counts = clean_counts + PRIOR_PSEUDOCOUNT * (1 - toxic_share)
    return (
        log(toxic_counts / toxic_share)
        - log(clean_counts / (1 - toxic_share))
        - sqrt(1 / toxic_counts + 1 / clean_counts)
    )


@dataclass(frozen=True)
class Lexicon:
    """Informative ``features`` and their log-odds. A token uses its longest matching feature, defaulting to 0."""

    features: pa.Array
    log_odds: np.ndarray

    def token_scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's score (flattened across texts) and the word count per text."""
        tokens, token_indices, word_counts = extract_distinct_tokens(texts)
        longest_first = [
            tokens,
            *(
                pc.utf8_slice_codeunits(tokens, 0, length)
                for length in STEM_LENGTHS[::-1]
            ),
        ]
        feature_indices = pc.coalesce(
            *(pc.index_in(feature, self.features) for feature in longest_first)
        )
        return (
            np.append(self.log_odds, 0.0)[feature_indices.fill_null(-1).to_numpy()]
            - TOKEN_COST
        )[token_indices], word_counts

    def passages(self, texts: pa.Array) -> Iterator[tuple[int, list[Passage]]]:
        """Yield each text's word count and its passages from ``find_maximal_passages``."""
        scores, word_counts = self.token_scores(texts)
        for offset, count in zip(
            sizes_to_offsets(word_counts).tolist(), word_counts.tolist()
        ):
            yield count, find_maximal_passages(scores[offset : offset + count])


def find_maximal_passages(scores: np.ndarray) -> list[Passage]:
    """Find all maximal-scoring segments in linear time (Ruzzo and Tompa, 1999).

    Equivalent to taking the highest-scoring segment and recursing on either side until no positive segment remains.
    """
    positive_indices = np.flatnonzero(scores > 0)
    if not len(positive_indices):
        return []
    prefix_sums = np.append(0.0, np.cumsum(scores))
    # Each entry holds a segment's bounds, their prefix sums, and the index of the last earlier entry with a lower start sum.
    stack: list[tuple[int, int, float, float, int]] = []
    for start, start_sum, end_sum in zip(
        positive_indices.tolist(),
        prefix_sums[positive_indices].tolist(),
        prefix_sums[positive_indices + 1].tolist(),
    ):
        end, prev_index = start + 1, len(stack) - 1
        while prev_index >= 0 and stack[prev_index][2] >= start_sum:
            prev_index = stack[prev_index][4]
        while prev_index >= 0 and stack[prev_index][3] < end_sum:
            merge_index = prev_index
            start, _, start_sum, _, prev_index = stack[merge_index]
            del stack[merge_index:]
        stack.append((start, end, start_sum, end_sum, prev_index))
    return [
        Passage(start, end, end_sum - start_sum)
        for start, end, start_sum, end_sum, _ in stack
    ]
