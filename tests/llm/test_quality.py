"""Tests for importance resampling: sampling distribution and accuracy on held-out documents."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    physical_plan,
    make_text,
    collect_sorted_rows,
    words,
)
from threadtally.llm.documents import sample_labelled_texts, read_table
from threadtally.llm.quality import gumbel_top_k, importance_resample, filter_resampled

CLEAN_DOCS = [(i, make_text(i, 150)) for i in range(100)]
# Synthetic, deliberately low-quality documents.
UPPERCASE_DOCS = [(200 + i, "!! ".join(words(i, 100)).upper()) for i in range(10)]
REPETITIVE_DOCS = [
    (300 + i, " ".join(f"{word} " * 9 for word in words(i, 15))) for i in range(10)
]


@pytest.fixture(scope="module")
def target(spark):
    return documents(spark, [(i, make_text(1000 + i, 500)) for i in range(200)])


def test_filter_preserves_clean_rows_and_drops_low_quality_and_blank(
    spark, target, as_if_large
):
    good = [
        *CLEAN_DOCS,
        CLEAN_DOCS[0],
        (None, make_text(400, 100)),
        (401, make_text(401, 100_000)),
    ]
    bad = [
        *UPPERCASE_DOCS,
        *REPETITIVE_DOCS,
        (None, "!! " * 99),
        (500, None),
        (501, ""),
        (502, " \n"),
    ]
    docs = documents(spark, good + bad, "doc kept")
    expected = documents(spark, good, "doc kept")
    filtered = filter_resampled(docs, target)
    assert collect_sorted_rows(filtered) == collect_sorted_rows(expected)
    assert "Exchange" not in physical_plan(filtered)


def test_explicit_k_selects_top_k_by_sample_key(spark, target):
    docs = documents(spark, CLEAN_DOCS + UPPERCASE_DOCS)
    sample = importance_resample(docs, target, k=30).collect()
    ranked = sorted(sample, key=lambda row: -row.sample_key)
    assert [(row.rank, row.kept) for row in ranked] == [
        (n, n <= 30) for n in range(1, 111)
    ]
    assert {row.doc_id for row in ranked[100:]} == dict(UPPERCASE_DOCS).keys()
    selected = filter_resampled(docs.repartition(3), target, k=30).collect()
    assert {row.doc_id for row in selected} == {row.doc_id for row in ranked[:30]}


def test_empty_target_gives_uniform_weights(spark):
    sample = importance_resample(
        documents(spark, CLEAN_DOCS[:3] + UPPERCASE_DOCS), documents(spark, [])
    )
    assert all(abs(row.log_weight) < 1e-9 and row.kept for row in sample.collect())


def test_sampling_is_proportional_to_weights_and_deterministic(spark):
    weights = spark.range(40_000).select(
        F.col("id").alias("doc"), (F.col("id") % 2 * math.log(4)).alias("log_weight")
    )

    def sample_ids(df, seed):
        return {row.doc for row in gumbel_top_k(df, 1000, seed).where("kept").collect()}

    sample = sample_ids(weights, seed=1)
    assert Counter(doc % 2 for doc in sample)[1] == pytest.approx(800, abs=45)
    assert (
        sample
        == sample_ids(weights.repartition(3), seed=1)
        != sample_ids(weights, seed=2)
    )


def test_accuracy_on_held_out_documents(spark, large_dir):
    docs, labels = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    train = labels.where("quality = 1 AND doc_id % 2 = 0")
    sample = importance_resample(
        docs, sample_labelled_texts(docs, train, "quality", limit=5000)
    )
    held_out = sample.join(labels.where("doc_id % 2 = 1"), "doc_id")
    keep_rates = dict(
        held_out.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05
