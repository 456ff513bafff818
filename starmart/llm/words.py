"""Split batches of text into words and compute 64-bit fingerprints of words and word sequences.

A word is a maximal run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. A null text has no words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from starmart.llm.batches import sizes_to_offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_1)
    values = (values ^ (values >> 27)) * np.uint64(_MIX_2)
    return values ^ (values >> 31)


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets of the text boundaries."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from the bytes of ``data`` between consecutive ``offsets``."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def find_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offset of each word in the output of ``to_utf8_bytes``."""
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_boundary = np.append(True, is_space)
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary[:-1] & ~is_space)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened words of all texts and the word count per text."""
    trimmed = pc.ascii_trim_whitespace(texts.cast(pa.string()))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), pc.list_value_length(word_lists).fill_null(
        0
    ).to_numpy().astype(np.int64)


def fingerprint_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``split_words``, but return a fingerprint in place of each word."""
    words, word_counts = split_words(texts)
    dict_encoded = words.cast(pa.binary()).dictionary_encode()
    distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
    fingerprints = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    return fingerprints[dict_encoded.indices.to_numpy()], word_counts


def fingerprint_sequences(
    word_hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Fingerprint the ``lengths`` words at each start, using a rolling hash whose cost is independent of length."""
    powers, inverse_powers = (
        np.cumprod(
            np.full(
                len(word_hashes), pow(GOLDEN_RATIO_64, exponent, 1 << 64), np.uint64
            )
        )
        for exponent in (1, -1)
    )
    prefix_sums = sizes_to_offsets((word_hashes * powers).view(np.int64)).view(
        np.uint64
    )
    return mix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[starts]
    )


def fingerprint_shingles(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprints of all word shingles and the shingle count per text.

    A text with at least one word but fewer than ``shingle_size`` yields a single shingle.
    """
    word_hashes, word_counts = fingerprint_words(texts)
    shingle_counts = np.maximum(
        word_counts - shingle_size + 1, np.minimum(word_counts, 1)
    )
    starts = concat_ranges(sizes_to_offsets(word_counts)[:-1], shingle_counts)
    lengths = np.repeat(np.minimum(word_counts, shingle_size), shingle_counts)
    return fingerprint_sequences(word_hashes, starts, lengths), shingle_counts
