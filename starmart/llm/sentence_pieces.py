"""SentencePiece encoding and decoding.

Encoding is a single-pass Viterbi search using an Aho-Corasick automaton over the pieces. At each character,
the output links list the pieces that end there, and each piece relaxes the best score for that position.

In a unigram model the scores are log-probabilities, and the best path is the encoding. In a byte-pair encoding
(BPE) model the scores only rank the merges, so a piece may follow another only if the merges would keep the two
separate. This leaves exactly one path, which is the model's own encoding (Berglund and van der Merwe, 2023).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import flatten, list_array, struct_array, make_text_udf
from starmart.llm.word_cache import CACHED_SLICE_BYTES, TOKEN_IDS_TYPE, WordCache
from starmart.llm.words import from_utf8_bytes, to_utf8_bytes
from starmart.runtime import ship_package

_SPACE_MARK = "▁"
_UNKNOWN_TEXT = " ⁇ "
_NORMALIZATION_PROBE = "A  ﬁ\tＡ "
_CONTINUATION_BYTES = slice(0x80, 0xC0)
_LISTS_PER_BATCH = 256


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary mapping each piece, written with plain spaces, to its id and score.

    An out-of-vocabulary character falls back to the ``byte_ids`` of its UTF-8 bytes, or to ``unknown_id`` if the
    model has no byte fallback. ``ranks_merges`` is true for a BPE model.
    """

    pieces: Mapping[str, tuple[int, float]]
    byte_ids: Sequence[int] = ()
    unknown_id: int = 0
    ranks_merges: bool = False

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a model file. The model must prepend a space to each text and apply no other normalization."""
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        if processor.normalize(
            _NORMALIZATION_PROBE
        ) != f" {_NORMALIZATION_PROBE}".replace(" ", _SPACE_MARK):
            raise ValueError(
                f"{path} normalizes its input, so texts could not be decoded exactly"
            )
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        regular_ids = [
            i
            for i in range(len(processor))
            if not any(check(i) for check in special_checks)
        ]
        pieces = {
            processor.id_to_piece(i).replace(_SPACE_MARK, " "): (
                i,
                processor.get_score(i),
            )
            for i in regular_ids
        }
        byte_ids = [i for i in range(len(processor)) if processor.is_byte(i)]
        return cls(
            pieces,
            byte_ids,
            processor.unk_id(),
            all(score.is_integer() for _, score in pieces.values()),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids.

        Texts are split at boundaries that no piece can span, and each distinct segment is encoded once.
        """
        texts = texts.cast(pa.string())
        data, offsets = to_utf8_bytes(
            pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
            )
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._is_never_spanned[
            (data[:-1].astype(np.uint16) << 8) | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids = self._cache.encode(
            from_utf8_bytes(data, boundaries),
            np.diff(np.searchsorted(boundaries, offsets)),
        )
        return pa.ListArray.from_arrays(ids.offsets, ids.values, mask=texts.is_null())

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids, sizes = flatten(id_lists)
        unused_id = len(self._bytes_by_id) - 1
        token_bytes = self._bytes_by_id.take(
            np.where((ids >= 0) & (ids < unused_id), ids, unused_id).astype(np.int32)
        )
        joined = pc.binary_join(list_array(token_bytes, sizes), b"").to_pylist()
        texts = [text.decode(errors="replace").removeprefix(" ") for text in joined]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )

    def best_path(self, word: str) -> list[int]:
        """Return the token ids of the highest-scoring segmentation of ``word``."""
        may_follow = self._may_follow
        penalty = self._unknown_score
        best_score = [0.0] + [-math.inf] * len(word)
        last_piece = [""] * (len(word) + 1)
        finalized_pos = 0
        for match_end, (piece, size, score) in self._automaton.iter(word):
            while finalized_pos < match_end:
                finalized_pos += 1
                if not last_piece[finalized_pos]:
                    best_score[finalized_pos] = best_score[finalized_pos - 1] + penalty
            end = match_end + 1
            path_score = best_score[end - size] + score
            if path_score > best_score[end] and may_follow(
                last_piece[end - size], piece
            ):
                best_score[end], last_piece[end] = path_score, piece
        ids, end = [], len(word)
        while end:
            ids += (
                [self.pieces[last_piece[end]][0]]
                if last_piece[end]
                else self._fallback(word[end - 1])[::-1]
            )
            end -= len(last_piece[end]) or 1
        return ids[::-1]

    def _fallback(self, character: str) -> list[int]:
        return (
            [self.byte_ids[byte] for byte in character.encode()]
            if self.byte_ids
            else [self.unknown_id]
        )

    def _merges_leave_apart(self, left: str, right: str) -> bool:
        parts = list(left + right)
        while True:
            pair_entries = (
                self.pieces.get(first + second) for first, second in pairwise(parts)
            )
            merges = [
                (-entry[1], index) for index, entry in enumerate(pair_entries) if entry
            ]
            if not merges:
                return parts == ([left, right] if left else [right])
            _, index = min(merges)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]

    @cached_property
    def _may_follow(self) -> Callable[[str, str], bool]:
        return (
            lru_cache(1 << 18)(self._merges_leave_apart)
            if self.ranks_merges
            else lambda left, right: True
        )

    @cached_property
    def _is_never_spanned(self) -> np.ndarray:
        """Byte-pair lookup table: true if the second byte starts a character and no piece contains the pair."""
        table = np.ones((256, 256), bool)
        table[:, _CONTINUATION_BYTES] = False
        for piece in self.pieces:
            for first, second in pairwise(piece.encode()):
                table[first, second] = False
        return table.ravel()

    @cached_property
    def _unknown_score(self) -> float:
        return min(score for _, score in self.pieces.values()) - 10

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, (_, score) in self.pieces.items():
            automaton.add_word(piece, (piece, len(piece), score))
        automaton.make_automaton()
        return automaton

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(
            lambda words: pa.array(
                [self.best_path(word) for word in words], TOKEN_IDS_TYPE
            )
        )

    @cached_property
    def _bytes_by_id(self) -> pa.Array:
        """Decoded bytes for each token id, followed by one empty entry for all unused ids."""
        id_to_bytes = {
            token_id: piece.encode() for piece, (token_id, _) in self.pieces.items()
        }
        id_to_bytes |= {
            token_id: bytes([byte]) for byte, token_id in enumerate(self.byte_ids)
        }
        id_to_bytes[self.unknown_id] = _UNKNOWN_TEXT.encode()
        return pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)]
        )


def encode_texts(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Encode each full text, returning ``doc_id``, ``ids`` and ``round_trip`` (whether decoding restores the text).

    A null text produces null ids, and an empty text produces an empty array. A literal U+2581 is encoded as bytes
    rather than as the space it represents in model files, so that decoding preserves it. Rows are encoded
    independently, with no id filtering or deduplication. Other columns are ignored, and empty input returns an
    empty result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(replace(model))

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids = broadcast_model.value.encode(texts)
        return struct_array(
            ids=ids,
            round_trip=pc.equal(broadcast_model.value.decode(ids), texts).fill_null(
                True
            ),
        )

    encode_udf = make_text_udf(
        encode_batch, "ids array<int>, round_trip boolean", CACHED_SLICE_BYTES
    )
    return docs.select(
        "doc_id", encode_udf(F.col("text").cast("string")).alias("coded")
    ).select("doc_id", "coded.*")


def decode_ids(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``.

    A null ``ids`` array produces a null text. Control ids, null elements and out-of-vocabulary ids are skipped,
    and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    ship_package(encoded.sparkSession)
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(replace(model))

    @F.arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        batch_starts = range(0, max(len(id_lists), 1), _LISTS_PER_BATCH)
        return pa.concat_arrays(
            [
                broadcast_model.value.decode(id_lists.slice(start, _LISTS_PER_BATCH))
                for start in batch_starts
            ]
        )

    return encoded.select("doc_id", decode_udf("ids").alias("text"))
