"""A single digest index shard: stored keys with a cuckoo filter (Fan et al., 2014) to prefilter lookups."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

from starmart.llm.words import mix64

KEY_DTYPE = np.dtype("S32")
SLOTS_PER_BUCKET = 4
_MAX_EVICTIONS = 200
_KEYS_PER_BATCH = 1024


@dataclass
class CuckooFilter:
    """Cuckoo filter storing 16-bit fingerprints of 32-byte digests.

    It has no false negatives and a false positive rate of about 1 in 10,000.
    """

    table: np.ndarray = field(
        default_factory=lambda: np.zeros((64, SLOTS_PER_BUCKET), np.uint16)
    )

    def contains(self, keys: np.ndarray) -> np.ndarray:
        fingerprints, buckets = self._locate(keys)
        slots = np.hstack(
            [self.table[buckets], self.table[self._other(buckets, fingerprints)]]
        )
        return (slots == fingerprints[:, None]).any(axis=1)

    def add(self, keys: np.ndarray) -> bool:
        """Insert distinct keys. Returns False on overflow: fingerprints were lost and the filter must be rebuilt."""
        fingerprints, buckets = self._locate(keys)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_EVICTIONS):
            if not len(fingerprints):
                break
            # Insert one fingerprint per bucket by swapping it with a slot's value: 0 if empty, else an evicted fingerprint.
            target_buckets, first_indices = np.unique(buckets, return_index=True)
            is_free = self.table[target_buckets] == 0
            slots = np.where(
                is_free.any(axis=1),
                is_free.argmax(axis=1),
                rng.integers(SLOTS_PER_BUCKET, size=len(first_indices)),
            )
            self.table[target_buckets, slots], fingerprints[first_indices] = (
                fingerprints[first_indices],
                self.table[target_buckets, slots],
            )
            fingerprints, buckets = (
                fingerprints[fingerprints != 0],
                self._other(buckets, fingerprints)[fingerprints != 0],
            )
        return not len(fingerprints)

    def remove(self, keys: np.ndarray) -> None:
        """Delete ``keys``, which must have been inserted previously."""
        fingerprints, buckets = self._locate(keys)
        for fingerprint, primary, alternate in zip(
            fingerprints, buckets, self._other(buckets, fingerprints)
        ):
            slots = self.table[
                primary if fingerprint in self.table[primary] else alternate
            ]
            slots[(slots == fingerprint).argmax()] = 0

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        words = np.ascontiguousarray(keys).view("<u8").reshape(-1, 4)
        return (words[:, 0] % 0xFFFF + 1).astype(np.uint16), (
            words[:, 1] % len(self.table)
        ).astype(np.int64)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return buckets ^ (
            mix64(fingerprints.astype(np.uint64)) % len(self.table)
        ).astype(np.int64)


@dataclass
class DigestCounter:
    """Reference counts of indexed documents per digest. Stored keys are searched only on a filter hit."""

    filter: CuckooFilter = field(default_factory=CuckooFilter)
    keys: np.ndarray = field(default_factory=lambda: np.empty(0, KEY_DTYPE))
    counts: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    def insert(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Increment the document counts for ``keys``, which may contain duplicates."""
        offset = 0
        while offset < len(keys):
            batch = slice(offset, offset + max(_KEYS_PER_BATCH, len(self.keys) // 8))
            batch_keys, batch_counts = _sum_counts_by_key(keys[batch], counts[batch])
            indices = self._places(batch_keys)
            self.counts[indices[indices >= 0]] += batch_counts[indices >= 0]
            self._append(batch_keys[indices < 0], batch_counts[indices < 0])
            offset = batch.stop

    def delete(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Decrement the document counts for ``keys``, removing keys that reach zero. Unknown keys are ignored."""
        keys, counts = _sum_counts_by_key(keys, counts)
        indices = self._places(keys)
        self.counts[indices[indices >= 0]] -= counts[indices >= 0]
        is_referenced = self.counts > 0
        self.filter.remove(self.keys[~is_referenced])
        self.keys, self.counts = self.keys[is_referenced], self.counts[is_referenced]

    def _places(self, sorted_keys: np.ndarray) -> np.ndarray:
        """Return each key's index in ``self.keys``, or -1 if absent. Input must be sorted ascending."""
        indices = np.full(len(sorted_keys), -1)
        hits = np.flatnonzero(self.filter.contains(sorted_keys))
        if len(hits):
            candidates = hits[
                np.searchsorted(sorted_keys[hits], self.keys).clip(max=len(hits) - 1)
            ]
            matched = np.flatnonzero(sorted_keys[candidates] == self.keys)
            indices[candidates[matched]] = matched
        return indices

    def _append(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.keys, self.counts = np.concatenate([self.keys, keys]), np.concatenate(
            [self.counts, counts]
        )
        while len(self.keys) > self.filter.table.size or not self.filter.add(keys):
            self.filter, keys = (
                CuckooFilter(
                    np.zeros((2 * len(self.filter.table), SLOTS_PER_BUCKET), np.uint16)
                ),
                self.keys,
            )


def _sum_counts_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, np.bincount(inverse, counts, len(unique_keys)).astype(np.int64)
