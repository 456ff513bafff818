"""Min-max hashing (Ji et al., 2013) of shingle sets, with exact Jaccard verification of candidates."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from starmart.llm.batches import (
    list_array,
    sizes_to_offsets,
    sizes_to_group_indices,
    find_runs,
    struct_array,
)
from starmart.llm.words import mix64, fingerprint_shingles


@dataclass(frozen=True)
class MinMaxHash:
    """Similarity threshold and locality-sensitive hashing (LSH) scheme for near-duplicate detection.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity of
    at least ``percent``. Each permutation yields a minimum and a maximum, so ``bands`` x ``rows`` values need
    half as many permutations. A band holds only minima or only maxima, so its values are independent and two
    sets of similarity J collide in it with probability J ** rows. With the defaults, the false negative rate
    is 5 per million pairs exactly at the threshold, and 6 per billion at 0.85.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    rows: int = 6

    def __post_init__(self):
        if (
            self.bands % 2
            or min(self.shingle_words, self.bands, self.rows) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "Sizes must be positive, bands even and the percentage at most 100"
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle fingerprints of each text after ASCII lower-casing."""
        shingles, sizes = fingerprint_shingles(
            pc.ascii_lower(texts), self.shingle_words
        )
        sorted_shingles = (
            np.sort(text_shingles)
            for text_shingles in np.split(shingles, np.cumsum(sizes))[:-1]
        )
        return [
            text_shingles[find_runs(text_shingles)[0]]
            for text_shingles in sorted_shingles
        ]

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature per set: its minima under all permutations, then its maxima. Empty sets get zeros."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        values = np.concatenate(shingle_sets).astype(np.uint32)
        starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
        # The fingerprints are already random, so multiplying by an odd number is a sufficient permutation.
        multipliers = (
            mix64(
                np.arange(1, self.bands * self.rows // 2 + 1, dtype=np.uint64)
            ).astype(np.uint32)
            | 1
        )
        extrema = np.empty((2, len(multipliers), len(starts)), np.uint32)
        permuted = np.empty_like(values)
        for index, multiplier in enumerate(multipliers):
            np.multiply(values, multiplier, out=permuted)
            extrema[:, index] = np.minimum.reduceat(
                permuted, starts
            ), np.maximum.reduceat(permuted, starts)
        signatures = np.zeros((len(shingle_sets), 2 * len(multipliers)), np.uint32)
        signatures[sizes > 0] = extrema.reshape(2 * len(multipliers), -1).T
        return signatures

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle set size, a 128-bit digest of the set and its LSH bucket in each band."""
        shingle_sets = self.shingle_sets(texts)
        buckets = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for row in (
            self.signatures(shingle_sets)
            .reshape(len(shingle_sets), self.bands, self.rows)
            .transpose(2, 0, 1)
        ):
            buckets = mix64(buckets ^ row)
        return struct_array(
            n_shingles=pa.array(
                [len(shingles) for shingles in shingle_sets], pa.int64()
            ),
            digest=pa.array(
                [
                    xxhash.xxh3_128_digest(shingles.tobytes())
                    for shingles in shingle_sets
                ],
                pa.binary(),
            ),
            buckets=list_array(
                buckets.view(np.int64).ravel(), np.full(len(shingle_sets), self.bands)
            ),
        )

    def join_components(
        self, texts: pa.Array, buckets: np.ndarray, components: np.ndarray
    ) -> np.ndarray:
        """Return each text's component ID after merging the ``components`` of near duplicates that share a bucket.

        Full sets are compared as bitsets over the shingles that occur in at least two of these texts. A text with
        too many unique shingles cannot match, and texts that are already connected are not compared again.
        """
        shingle_sets = self.shingle_sets(texts)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        _, columns, counts = np.unique(
            np.concatenate(shingle_sets), return_inverse=True, return_counts=True
        )
        is_shared = counts[columns] > 1
        text_indices = sizes_to_group_indices(sizes)[is_shared]
        columns = np.cumsum(counts > 1)[columns[is_shared]]
        bitsets = np.zeros(
            (len(shingle_sets), columns.max(initial=0) // 64 + 1), np.uint64
        )
        np.add.at(
            bitsets.ravel(),
            text_indices * bitsets.shape[1] + columns // 64,
            1 << (columns % 64).astype(np.uint64),
        )

        components = components.copy()
        candidates = np.flatnonzero(
            100 * np.bincount(text_indices, minlength=len(shingle_sets))
            >= self.percent * sizes
        )
        for next_index, current in enumerate(candidates[:-1], start=1):
            others = candidates[next_index:][
                components[candidates[next_index:]] != components[current]
            ]
            others = others[(buckets[others] == buckets[current]).any(axis=1)]
            intersection_sizes = np.bitwise_count(
                bitsets[others] & bitsets[current]
            ).sum(axis=1, dtype=np.int64)
            matches = others[
                100 * intersection_sizes
                >= self.percent * (sizes[others] + sizes[current] - intersection_sizes)
            ]
            if len(matches):
                matched_components = components[[current, *matches]]
                components[np.isin(components, matched_components)] = (
                    matched_components.min()
                )
        return components
