"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from starmart.llm.batches import list_array
from starmart.llm.word_cache import TOKEN_IDS_TYPE, WordCache
from starmart.llm.words import from_utf8_bytes, split_words, to_utf8_bytes

_SPACING_PROBE = " One  two's,\t3 4\n\n\x0b(five)\x0c\r\nsix. "
_WORD_CACHE_CAPACITY = 800_000


def get_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """A tokenizer serialized with the contents of its vocabulary file, so executors need no local copy."""

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids, without truncation or added special tokens. Null text gives an empty list."""
        if self._encodes_words_alone:
            return self._cache.encode(*split_words(_separate_punctuation(texts)))
        return pa.array(
            [self._ids(text or "") for text in texts.to_pylist()], TOKEN_IDS_TYPE
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _encodes_words_alone(self) -> bool:
        """Whether whitespace is dropped and no token spans two words, or a word and its trailing period or comma."""
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join([_SPACING_PROBE, *added_tokens])
        words, _ = split_words(_separate_punctuation(pa.array([probe])))
        return self._ids(probe) == [
            token_id for word in words.to_pylist() for token_id in self._ids(word)
        ]

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_words, _WORD_CACHE_CAPACITY)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        encoding = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        token_starts = np.array([start for start, _ in encoding.offsets], np.int64)
        ends = np.searchsorted(
            token_starts, np.cumsum([len(word) + 1 for word in words])
        )
        return list_array(np.array(encoding.ids, np.int32), np.diff(ends, prepend=0))


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between an ASCII letter and a following period or comma to reduce the number of distinct words."""
    data, offsets = to_utf8_bytes(texts)
    punct_positions = (
        np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    )
    punct_positions = punct_positions[
        np.strings.isalpha(data[punct_positions - 1].view("S1"))
    ]
    return from_utf8_bytes(
        np.insert(data, punct_positions, ord(" ")),
        offsets + np.searchsorted(punct_positions, offsets),
    )
