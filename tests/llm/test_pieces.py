"""Tests for unigram tokenization using brute force, SentencePiece and lossless round trips."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    documents,
    physical_plan,
    make_text,
    collect_sorted_rows,
    table,
)
from threadtally.llm.arrays import RaggedArray
from threadtally.llm.pieces.tokenize import decode, encode, load_model
from threadtally.llm.pieces.trie import DoubleArrayTrie
from threadtally.llm.pieces.unigram import Piece, UnigramModel, read_pieces
from threadtally.llm.queries import default_model_path

BYTE_PIECES = [Piece(f"<0x{byte:02X}>", 0, "byte") for byte in range(256)]


@pytest.fixture(scope="module")
def model(spark):
    return load_model(spark, default_model_path())


def encode_to_ids(model, texts) -> list[list[int]]:
    return (
        model.encode(RaggedArray.of_texts(pa.array(texts, pa.string())))
        .to_lists()
        .to_pylist()
    )


@settings(deadline=None)
@given(st.sets(st.binary(min_size=1, max_size=4), max_size=40), st.binary(max_size=8))
def test_trie_search_matches_brute_force(keys, separator):
    key_ids = {key: i for i, key in enumerate(keys)}
    data = separator.join(keys)
    matches = DoubleArrayTrie(key_ids).matches(
        np.frombuffer(data, np.uint8), len(data) - np.arange(len(data))
    )
    actual = {pair for _, starts, ids in matches for pair in zip(starts, ids)}
    offsets = range(len(data))
    assert actual == {
        (i, key_ids[key]) for key in keys for i in offsets if data.startswith(key, i)
    }


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("aé▁", min_size=1, max_size=3), st.integers(-9, -1), min_size=1
    ),
    st.lists(st.text("aé x", max_size=8), max_size=4),
)
def test_viterbi_finds_optimal_segmentation(scores, texts):
    small_model = UnigramModel(
        [*(Piece(*entry) for entry in scores.items()), *BYTE_PIECES]
    )

    def best_score(text):
        vocab = {text[:1]: min(scores.values()) - 10} | scores
        prefixes = (piece for piece in vocab if text.startswith(piece))
        return (
            max(vocab[piece] + best_score(text[len(piece) :]) for piece in prefixes)
            if text
            else 0
        )

    expected = [best_score(text and "▁" + text.replace(" ", "▁")) for text in texts]
    assert [
        small_model.scores[ids].sum() for ids in encode_to_ids(small_model, texts)
    ] == expected


def test_unigram_token_ids_match_sentencepiece():
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    model_bytes = Path(default_model_path().removeprefix("file:")).read_bytes()
    proto = model_pb2.ModelProto.FromString(model_bytes)
    proto.trainer_spec.model_type = model_pb2.TrainerSpec.UNIGRAM
    for entry, piece in zip(proto.pieces, read_pieces(model_bytes)):
        entry.score = piece.score

    texts = [make_text(seed, 12) for seed in range(200)] + [
        "Tab\tand  東京 🦜\nend ",
        "",
    ]
    expected = SentencePieceProcessor(model_proto=proto.SerializeToString()).encode(
        texts
    )
    assert (
        encode_to_ids(UnigramModel(read_pieces(proto.SerializeToString())), texts)
        == expected
    )


@settings(deadline=None)
@given(st.lists(st.text().map(str.encode) | st.binary(), max_size=5))
def test_round_trips_arbitrary_bytes(model, texts):
    encoded = model.encode(RaggedArray.of_texts(pa.array(texts, pa.binary())))
    assert model.decode(encoded).to_binary().to_pylist() == texts


def test_round_trips_dataframe_without_shuffle(spark, model):
    texts = [None, "", " ", "  a ▁ b\r\n", "<s>", "a" * 20_000, make_text(1, 300_000)]
    docs = documents(
        spark, [*enumerate(texts), (None, "x"), (None, "x")], "token_ids ids"
    )
    encoded = encode(docs, model, verify=True)
    assert "Exchange" not in physical_plan(encoded)
    assert collect_sorted_rows(decode(encoded, model)) == collect_sorted_rows(
        docs.select("doc_id", "text")
    )
    encoded_rows = collect_sorted_rows(encoded)
    assert encoded_rows[:2] == [(0, None, None, True), (1, [], 0, True)]
    assert all(round_trip for *_, round_trip in encoded_rows)


def test_decode_handles_control_tokens_invalid_ids_and_incomplete_utf8(spark, model):
    [hello_ids] = encode_to_ids(model, ["hello"])
    rows = [
        (1, [1, *hello_ids, 2]),
        (2, [*hello_ids, None, 10**12]),
        (3, [int(model.byte_ids[0xE2])]),
    ]
    decoded = decode(table(spark, "doc_id long, token_ids array<long>", rows), model)
    assert collect_sorted_rows(decoded) == [
        (1, "hello"),
        (2, "hello ⁇  ⁇ "),
        (3, "\ufffd"),
    ]
