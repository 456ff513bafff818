"""Recompression (Jeż, 2015) of a word sequence into progressively longer symbols.

Two steps alternate. Run compression replaces each run of a repeated symbol with a new symbol. Pair compression
partitions the symbols into left and right sets and replaces each adjacent left-right pair. A new symbol's id is a
hash of what it replaces, and the partition is a hash of id and level, so all tasks assign the same ids without a
shared dictionary. Identical passages are therefore parsed the same way everywhere, except near their boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from starmart.llm.words import GOLDEN_RATIO_64, mix64

_LENGTH_BITS = 6


@dataclass(frozen=True)
class Symbols:
    """A sequence of symbols with their ids (``names``) and their ``lengths`` in words.

    A symbol's context is the inclusive word range from ``lows`` to ``highs``. Any text containing that word
    sequence produces the same symbol at the same relative position.
    """

    names: np.ndarray
    lengths: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def of_words(cls, words: np.ndarray) -> Symbols:
        positions = np.arange(len(words), dtype=np.int32)
        return cls(words, np.ones(len(words), np.int32), positions, positions)

    def take(self, indices: np.ndarray) -> Symbols:
        return Symbols(
            self.names[indices],
            self.lengths[indices],
            self.lows[indices],
            self.highs[indices],
        )

    def with_runs_named(self) -> tuple[Symbols, np.ndarray]:
        """Compress runs and return the resulting sequence and the indices of the new symbols.

        A run's context includes both neighbours, since they delimit it.
        """
        first, last = _find_block_bounds(self.names[1:] != self.names[:-1])
        names = self.names[first]
        run_lengths = (last - first + 1).astype(np.int32)
        merged = np.flatnonzero(run_lengths > 1)
        names[merged] = _hash_pair(names[merged], run_lengths[merged].astype(np.uint64))
        return (
            Symbols(
                names,
                self.lengths[first] * run_lengths,
                *self._context(first - 1, last + 1),
            ),
            merged,
        )

    def with_pairs_named(self, level: int) -> tuple[Symbols, np.ndarray]:
        """Compress pairs and return the resulting sequence and the indices of the new symbols.

        An unpaired symbol's context includes the neighbour it could have paired with.
        """
        is_left = (self.names & np.uint64(1 << level % 64)) != 0
        first, last = _find_block_bounds(is_left[1:] | ~is_left[:-1])
        names = self.names[first]
        lengths = self.lengths[first]
        merged = np.flatnonzero(last > first)
        names[merged] = _hash_pair(names[merged], self.names[last[merged]])
        lengths[merged] += self.lengths[last[merged]]
        return (
            Symbols(
                names,
                lengths,
                *self._context(first - ~is_left[first], last + is_left[last]),
            ),
            merged,
        )

    def _context(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the combined context of symbols ``first`` through ``last``.

        If a neighbour is missing, the context extends past the text boundary.
        """
        lows = self.lows.take(first, mode="clip")
        highs = self.highs.take(last, mode="clip")
        lows[0] -= first[0] < 0
        highs[-1] += last[-1] >= len(self.names)
        return lows, highs


def iter_interior_symbols(words: np.ndarray, window_size: int) -> Iterator[Symbols]:
    """Yield the words as symbols, then each level's new symbols whose context fits in ``window_size`` words."""
    symbols, level = Symbols.of_words(words), 0
    yield symbols
    while (symbols.highs - symbols.lows < window_size).any():
        symbols, merged = (
            symbols.with_pairs_named(level) if level % 2 else symbols.with_runs_named()
        )
        yield symbols.take(
            merged[symbols.highs[merged] - symbols.lows[merged] < window_size]
        )
        level += 1


def find_window_anchors(words: np.ndarray, window_size: int) -> np.ndarray:
    """Return the anchor of each sliding window of ``window_size`` words.

    The anchor is the longest symbol whose context lies within the window, with ties broken by symbol id. It
    depends only on the window's words, so identical windows always have the same anchor.
    """
    num_windows = len(words) - window_size + 1
    if num_windows < 1:
        return np.zeros(0, np.uint64)
    # Sparse table: entry (k, i) holds the best symbol valid for all 2 ** k windows starting at position i.
    best = np.zeros((window_size.bit_length(), num_windows), np.uint64)
    for symbols in iter_interior_symbols(words, window_size):
        first = np.maximum(symbols.highs - window_size + 1, 0)
        last = np.minimum(symbols.lows, num_windows - 1)
        eligible = np.flatnonzero(first <= last)
        first = first[eligible]
        last = last[eligible]
        lengths = symbols.lengths[eligible].clip(max=2**_LENGTH_BITS - 1)
        ranks = (lengths.astype(np.uint64) << (64 - _LENGTH_BITS)) | (
            symbols.names[eligible] >> _LENGTH_BITS
        )
        rows = np.log2(last - first + 1).astype(np.int64)
        for start in (first, last + 1 - (1 << rows)):
            np.maximum.at(best.ravel(), rows * num_windows + start, ranks)
    for row in range(len(best) - 1, 0, -1):
        half = 1 << (row - 1)
        np.maximum(best[row - 1], best[row], out=best[row - 1])
        np.maximum(best[row - 1, half:], best[row, :-half], out=best[row - 1, half:])
    return best[0]


def _find_block_bounds(is_boundary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each block, given a mask of boundaries between adjacent elements."""
    boundaries = np.flatnonzero(is_boundary)
    return np.append(0, boundaries + 1), np.append(boundaries, len(is_boundary))


def _hash_pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix64(first * np.uint64(GOLDEN_RATIO_64) + second)
