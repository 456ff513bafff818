"""Cache token ids per distinct word, for tokenizers whose tokens never span two words."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.batches import sizes_to_offsets

CACHED_SLICE_BYTES = 4 << 20
TOKEN_IDS_TYPE = pa.list_(pa.int32())
_WORDS_PER_CALL = 1024


class WordCache:
    """LFU cache of token ids for up to ``capacity`` words. On overflow, it evicts down to half its capacity.

    Words are looked up by hash and then compared in full, so a hash collision only causes a word to be re-encoded.
    """

    def __init__(
        self, encode_fn: Callable[[list[str]], pa.ListArray], capacity: int = 400_000
    ):
        self._encode = encode_fn
        self._capacity = capacity
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], TOKEN_IDS_TYPE)
        self._uses = np.zeros(0, np.int64)
        # Word hashes in ascending order, and the index into ``_words`` for each hash.
        self._hashes = np.zeros(0, np.int64)
        self._places = np.zeros(0, np.int64)

    def encode(self, words: pa.Array, word_counts: np.ndarray) -> pa.ListArray:
        """Return each text's token ids, given the flattened ``words`` of all texts and the word count per text."""
        dict_encoded = words.dictionary_encode()
        cache_indices = self._find_or_add(dict_encoded.dictionary)
        self._uses[cache_indices] += np.bincount(
            dict_encoded.indices.to_numpy(), minlength=len(cache_indices)
        )
        ids_by_word = self._ids.take(cache_indices).take(dict_encoded.indices)
        if len(self._words) > self._capacity:
            self._forget_rare_words()
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(sizes_to_offsets(word_counts)), ids_by_word.values
        )

    def _find_or_add(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and inserting any cache misses."""
        word_strings = distinct_words.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(hash, word_strings), np.int64, len(word_strings))
        order = np.argsort(hashes)
        slots = np.empty_like(hashes)
        slots[order] = np.searchsorted(self._hashes, hashes[order])
        cache_indices = np.append(self._places, -1)[slots]
        candidates = self._words.take(pa.array(cache_indices, mask=cache_indices < 0))
        is_new = (
            pc.not_equal(candidates, distinct_words)
            .fill_null(True)
            .to_numpy(zero_copy_only=False)
        )
        new_words = word_strings[is_new].tolist()
        new_indices = order[is_new[order]]
        cache_indices[is_new] = len(self._words) + np.arange(len(new_words))

        batches = (
            new_words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        self._ids = pa.concat_arrays([self._ids, *map(self._encode, batches)])
        self._words = pa.concat_arrays([self._words, distinct_words.filter(is_new)])
        self._uses = np.pad(self._uses, (0, len(new_words)))
        self._hashes = np.insert(self._hashes, slots[new_indices], hashes[new_indices])
        self._places = np.insert(
            self._places, slots[new_indices], cache_indices[new_indices]
        )
        return cache_indices

    def _forget_rare_words(self) -> None:
        keep_mask = np.zeros(len(self._words), bool)
        keep_mask[np.argsort(-self._uses, kind="stable")[: self._capacity // 2]] = True
        self._words, self._ids, self._uses = (
            self._words.filter(keep_mask),
            self._ids.filter(keep_mask),
            self._uses[keep_mask],
        )
        slots = np.flatnonzero(keep_mask[self._places])
        self._hashes, self._places = (
            self._hashes[slots],
            np.cumsum(keep_mask)[self._places[slots]] - 1,
        )
