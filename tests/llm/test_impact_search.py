"""Tests that the impact-ordered index returns exactly the same results as brute-force search."""

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from tests.llm.corpus import sort_rows, collect_sorted_rows, table
from threadtally.llm.impact_search import ImpactIndex, quantise, top_k_inner_products

VECTORS_SCHEMA = "vec_id long, vector array<long>, shard string"
SHAPES = array_shapes(min_dims=2, max_dims=2, max_side=30)


@settings(deadline=None, max_examples=200)
@given(arrays(np.int64, SHAPES, elements=st.integers(-1000, 1000)), st.integers(1, 12))
def test_search_matches_brute_force(vectors, k):
    query = np.roll(vectors[0], 1) - 3
    rows, scores, _ = ImpactIndex(vectors).search(query, k)
    expected = sorted(enumerate(vectors @ query), key=lambda hit: (-hit[1], hit[0]))[:k]
    assert list(zip(rows, scores)) == expected


def test_search_terminates_early_on_skewed_impacts():
    vectors = np.random.default_rng(1).pareto(2, (2000, 32)).clip(max=50) * 100
    vectors = vectors.astype(np.int64)
    hits = ImpactIndex(vectors).search(vectors[0], 10)
    assert hits.scores.tolist() == sorted(vectors @ vectors[0], reverse=True)[:10]
    assert hits.n_read < 0.5 * np.count_nonzero(vectors)


def test_scores_are_exact_beyond_int64_range():
    vectors = np.array([[2**40, 1], [2**40, -(2**40)], [3, 0], [-(2**63), 0]])
    rows, scores, _ = ImpactIndex(vectors).search(np.array([2**40, 2**40]), 3)
    assert list(zip(rows, scores)) == [(0, 2**80 + 2**40), (2, 3 * 2**40), (1, 0)]


def test_sharded_search_handles_duplicates_and_invalid_rows(spark, as_if_large):
    vectors = np.random.default_rng(2).integers(-9, 9, (150, 6)).tolist()
    valid = dict(enumerate([*vectors, *[vectors[0]] * 70, [0] * 6, [], [5, -5]]))
    rows = [
        *valid.items(),
        (3, valid[3]),
        (900, None),
        (901, [1, None]),
        (None, [9] * 6),
    ]
    queries = rows[:200:10] + rows[-7:]

    def exact_top_k(query_id):
        scores = {
            i: sum(a * b for a, b in zip(valid[query_id], valid[i])) for i in valid
        }
        ranked = sorted(valid.keys() - {query_id}, key=lambda i: (-scores[i], i))[:5]
        return [
            (query_id, rank, i, scores[i]) for rank, i in enumerate(ranked, start=1)
        ]

    tables = (table(spark, VECTORS_SCHEMA, records) for records in (queries, rows))
    result = top_k_inner_products(*tables, k=5, shard_vectors=40, block_queries=9)
    expected = [
        hit
        for query_id, _ in queries
        if query_id in valid
        for hit in exact_top_k(query_id)
    ]
    assert collect_sorted_rows(result) == sort_rows(expected)


def test_quantise_rounds_down_and_maps_non_finite_values_to_null(spark):
    df = table(spark, "v array<float>", [([0.5, -0.0001, math.nan, -math.inf, None],)])
    assert collect_sorted_rows(df.select(quantise("v", 1024))) == [
        ([512, -1, None, None, None],)
    ]
