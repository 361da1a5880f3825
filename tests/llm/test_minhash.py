"""Tests for the b-bit MinHash estimator, and for clustering against an all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import documents, sort_rows, make_text, collect_sorted_rows, words
from threadtally.llm.minhash import duplicates
from threadtally.llm.minhash.duplicates import (
    drop_near_duplicates,
    cluster_near_duplicates,
)
from threadtally.llm.minhash.signatures import MinHash


def brute_force_clusters(rows, n):
    def get_shingles(text):
        tokens = (text or "").encode().lower().split()
        return {
            tuple(tokens[i : i + n])
            for i in range(max(len(tokens) - n + 1, bool(tokens)))
        }

    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            clusters.update(dict.fromkeys(merged := clusters[a] | clusters[b], merged))
    return [
        (i, len(shingles[i]), min(clusters[i]), min(clusters[i]) == i) for i in shingles
    ]


def apply_random_edits(
    tokens: list[str], n_edits: int, rng: random.Random
) -> list[str]:
    edit_positions = set(rng.sample(range(len(tokens)), n_edits))
    return [
        str(rng.random()) if i in edit_positions else word
        for i, word in enumerate(tokens)
    ]


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("n_shared, n_own", [(0, 1), (8, 1), (100, 50), (400, 50)])
def test_estimator_is_unbiased_and_matches_theoretical_std(bits, n_shared, n_own):
    minhash = MinHash(shingle_words=1, bits=bits)

    def make_signatures(prefix):
        unique = [f"{prefix}{i}" for i in range(n_own)]
        texts = [
            " ".join(f"{n}.{word}" for word in [*range(n_shared), *unique])
            for n in range(400)
        ]
        return minhash.signatures(minhash.minima(minhash.shingle_sets(pa.array(texts))))

    estimates = minhash.estimate(make_signatures("a"), make_signatures("b"))
    similarity = n_shared / (n_shared + 2 * n_own)
    collision_prob = 2.0**-bits
    match_prob = collision_prob + (1 - collision_prob) * similarity
    assert estimates.mean() == pytest.approx(similarity, abs=0.01)
    expected_std = np.sqrt(match_prob * (1 - match_prob) / 256) / (1 - collision_prob)
    assert estimates.std() == pytest.approx(expected_std, rel=0.15)


def test_dense_clusters_chains_and_edge_cases_match_brute_force_with_small_blocks(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(duplicates, "BLOCK_BYTES", 8 * duplicates.MIN_DOC_WEIGHT_BYTES)
    rng = random.Random(3)
    dense_cluster = [
        apply_random_edits(words(1, 120), rng.randrange(3), rng) for _ in range(120)
    ]
    outliers = [
        apply_random_edits(words(1, 120), rng.randrange(5, 10), rng) for _ in range(30)
    ]
    borderline = [
        apply_random_edits(words(2, 120), rng.randrange(3, 7), rng) for _ in range(120)
    ]
    chain = [words(3, 200)]
    while len(chain) < 30:
        chain.append(apply_random_edits(chain[-1], 8, rng))
    texts = [
        " ".join(tokens) for tokens in dense_cluster + outliers + borderline + chain
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "Word",
        "word",
        "Ä",
        "ä",
        "a b c d e",
        "a\tb c\x0bd e  f",
    ]
    rng.shuffle(texts)

    rows = list(enumerate(texts, start=-50))
    clusters = cluster_near_duplicates(
        documents(spark, rows, "bucket kept"), MinHash(2)
    )
    assert collect_sorted_rows(clusters) == sort_rows(brute_force_clusters(rows, 2))


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    long_text = make_text(5, 200_000)
    short_text = make_text(6, 80)
    retained = [
        (1, long_text),
        (3, short_text),
        (5, ""),
        (6, ""),
        (7, None),
        (None, short_text),
    ]
    dropped = [(2, long_text[:-5000]), (3, short_text), (4, short_text + " more")]
    extra_names = "count kept row"
    assert collect_sorted_rows(
        drop_near_duplicates(documents(spark, retained + dropped, extra_names))
    ) == collect_sorted_rows(documents(spark, retained, extra_names))
