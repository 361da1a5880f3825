"""Tests that batch tokenization matches tokenizing each text individually."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from threadtally.llm.arrays import RaggedArray, iter_text_chunks
from threadtally.llm.tokens import ngram_hashes, split_on_whitespace, split_words

TEXTS = st.lists(st.none() | st.text("ab \n\0é", max_size=40), max_size=6)


def spelled(tokens) -> list[str]:
    bounds = zip(tokens.starts, tokens.starts + tokens.lengths)
    return [tokens.data[start:end].tobytes().decode() for start, end in bounds]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_hashes_are_equal_iff_ngrams_are_equal(texts, n):
    tokens = split_on_whitespace(pa.array(["cut off", *texts], pa.string())[1:])
    hashes = ngram_hashes(tokens.hashes(), n, whole_if_shorter=True)
    words = [(text or "").split() for text in texts]
    ngrams = [
        [tuple(w[i : i + n]) for i in range(max(len(w) - n + 1, bool(w)))]
        for w in words
    ]

    assert hashes.sizes.tolist() == [len(text_ngrams) for text_ngrams in ngrams]
    pairs = set(zip(sum(ngrams, []), hashes.values))
    assert len(pairs) == len(set(sum(ngrams, []))) == len(set(hashes.values))


def test_long_words_differing_at_any_position_have_distinct_hashes():
    variants = ["x" * pos + "y" + "x" * (40 - pos) for pos in range(41)]
    assert len(set(split_on_whitespace(pa.array(variants)).hashes().values)) == 41


def test_splits_words_on_unicode_punctuation():
    texts = pa.array(["“Ça va?” ¿sí—no!!"])
    assert spelled(split_words(texts)) == ["Ça", "va", "sí", "no"]
    assert (
        spelled(split_words(texts, keep_symbols=True))[2:]
        == "va ?” ¿ sí — no !!".split()
    )


def test_chunking_preserves_row_boundaries_and_order():
    texts = ["a" * 9, None, "", "b" * 30, "c", "d" * 9, "e"]
    chunks = [
        chunk["text"]
        for chunk in iter_text_chunks([pa.record_batch({"text": texts})], limit=10)
    ]
    assert list(map(len, chunks)) == [4, 1, 2]
    assert pa.concat_arrays(chunks).to_pylist() == texts
    assert RaggedArray.of_texts(chunks[2]).values.tobytes() == b"d" * 9 + b"e"
