"""Tests for SentencePiece encoding and decoding: library parity, optimal segmentation and round trips."""

from __future__ import annotations

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm import queries
from starmart.llm.sentence_pieces import PieceModel, decode_ids, encode_texts
from starmart.llm.tokens import get_vocabulary_path
from tests.llm.support import make_documents_df, make_edge_case_rows, load_sample_rows
from tests.support import assert_rows_equal

fragments = (
    st.text(max_size=4)
    | st.text("aeinrst .-=\n", max_size=40)
    | st.sampled_from([" " * 17, "<s>", "<0x0A>"])
)
texts = st.lists(fragments).map("".join)


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load(get_vocabulary_path("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def library() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(
        model_file=get_vocabulary_path("piece_bpe_32k.model")
    )


def best_segmentation_score(word: str, scores: dict[str, float]) -> float:
    candidate_scores = [
        scores[piece] + best_segmentation_score(word[len(piece) :], scores)
        for piece in scores
        if word.startswith(piece)
    ]
    return max(candidate_scores, default=0.0)


@settings(deadline=None, max_examples=300)
@given(st.lists(texts.filter(lambda text: "▁" not in text), max_size=3))
def test_bpe_ids_match_sentencepiece_library(model, library, batch):
    assert model.encode(pa.array(batch, pa.string())).to_pylist() == [
        library.encode(text) for text in batch
    ]


@settings(deadline=None)
@given(
    st.dictionaries(st.text("ab", min_size=1, max_size=4), st.floats(-9, -0.1)),
    st.text("ab", max_size=10),
)
def test_unigram_path_is_highest_scoring_segmentation(generated_scores, word):
    scores = {"a": -3.0, "b": -4.0, **generated_scores}
    pieces = list(scores)
    model = PieceModel(
        {piece: (piece_id, scores[piece]) for piece_id, piece in enumerate(pieces)}
    )
    path = [pieces[piece_id] for piece_id in model.best_path(word)]
    assert "".join(path) == word and sum(map(scores.get, path)) == pytest.approx(
        best_segmentation_score(word, scores)
    )


def test_out_of_vocabulary_characters_map_to_unknown_id_without_byte_fallback():
    assert PieceModel({"a": (1, -1.0), "xa": (2, -1.0)}, unknown_id=0).best_path(
        "?axa??"
    ) == [0, 1, 2, 0, 0]


def test_edge_case_rows_round_trip(spark, model):
    rows = [*make_edge_case_rows(), (1, " ▁ marks ▁a space  ")]
    encoded_df = encode_texts(make_documents_df(spark, rows), model)
    assert_rows_equal(decode_ids(encoded_df.where("round_trip"), model), rows)


def test_decode_handles_control_invalid_and_missing_ids(spark, model):
    rows = [
        (1, [1, model.pieces[" a"][0], None, -1, 10**6, 2]),
        (2, [model.byte_ids[0xFF]]),
        (3, None),
        (4, []),
    ]
    decoded_df = decode_ids(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), model
    )
    assert_rows_equal(decoded_df, [(1, "a"), (2, "�"), (3, None), (4, "")])


def test_empty_input_returns_no_rows(spark, model):
    assert (
        decode_ids(encode_texts(make_documents_df(spark, []), model), model).collect()
        == []
    )


def test_query_matches_sentencepiece_library(spark, sample_dir, library):
    encoded = [
        (doc_id, library.encode(text)) for doc_id, text in load_sample_rows(sample_dir)
    ]
    expected = [(doc_id, len(ids), ids, True) for doc_id, ids in encoded]
    assert_rows_equal(queries.sentence_piece_ids(spark, sample_dir), expected)
