"""Test block-max search against brute force, and toxicity scores against held-out labels."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, make_text, table
from threadtally.llm.documents import read_table
from threadtally.llm.queries import toxicity_scores
from threadtally.llm.toxicity.index import BlockMaxIndex, tf_idf
from threadtally.llm.toxicity.scoring import (
    fit_toxicity_model,
    platt_scaling,
    score_toxicity,
)
from threadtally.llm.toxicity.terms import TermCounts

LABELS_SCHEMA = "doc_id long, toxic int"


def counted(matrix: np.ndarray) -> TermCounts:
    rows, terms = np.nonzero(matrix)
    return TermCounts(len(matrix), rows, terms, matrix[rows, terms])


@pytest.mark.parametrize("k", [1, 10, 1000])
def test_block_max_search_matches_brute_force_with_ties(k):
    rng = np.random.default_rng(k)
    rates = 1 / np.arange(1, 31)
    idf = rng.uniform(1, 5, 30)
    examples, queries = (counted(rng.poisson(rates, (n, 30))) for n in (600, 40))
    dense = np.zeros((600, 30))
    dense[examples.rows, examples.terms] = tf_idf(examples, idf)

    results = list(BlockMaxIndex(examples, idf, block_rows=8).neighbours(queries, k))
    assert [row for row, *_ in results] == sorted(set(queries.rows))
    for row, neighbours, cosines in results:
        query = queries.where(queries.rows == row)
        exact = sum(
            w * dense[:, term] for term, w in zip(query.terms, tf_idf(query, idf))
        )
        expected = sorted(np.flatnonzero(exact), key=lambda example: -exact[example])[
            :k
        ]
        assert neighbours.tolist() == expected
        assert cosines == pytest.approx(exact[expected])


def test_platt_scaling_recovers_logistic_coefficients():
    rng = np.random.default_rng(0)
    votes = rng.random(50_000)
    is_toxic = rng.random(50_000) < 1 / (1 + np.exp(3 - 5 * votes))
    assert platt_scaling(votes, is_toxic) == pytest.approx((-3, 5), abs=0.15)


def test_detects_unseen_inflections_at_any_position_with_evidence(spark, as_if_large):
    # "Zorgle" is a made-up insult used as the toxic term.
    train_rows = [(i, make_text(i, 60) + f" zorgle{i}" * (i < 20)) for i in range(150)]
    train_rows += [(1000 + i, train_rows[0][1]) for i in range(50)]
    labels = [(doc_id, int("zorgle" in text)) for doc_id, text in train_rows] + [
        (1, 0),
        (500, None),
    ]
    toxic = [
        (500, make_text(500, 200_000) + " “ZORGLERS”!"),
        (None, "zorglish"),
        (None, "zorglish"),
    ]
    clean = [(600, make_text(600, 60)), (601, ""), (602, None), (603, make_text(0, 60))]
    docs_df = documents(spark, train_rows + toxic + clean, "label toxic score key")

    model = fit_toxicity_model(docs_df, table(spark, LABELS_SCHEMA, labels))
    scores = score_toxicity(docs_df, model).collect()
    assert len(scores) == docs_df.count()
    by_id = {row.doc_id: row for row in scores}
    assert all(by_id[doc_id].score > 0.9 for doc_id, _ in toxic)
    assert all(
        by_id[doc_id].score < 0.05 and not by_id[doc_id].evidence for doc_id, _ in clean
    )
    assert len(by_id[500].evidence) == 10
    assert all(
        neighbour.toxic and neighbour.doc_id < 20 for neighbour in by_id[500].evidence
    )


@pytest.mark.parametrize(
    "labels, score", [([], 0), ([(1, 0), (2, 0)], 0.25), ([(1, 1)], 2 / 3)]
)
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, labels, score):
    docs_df = documents(spark, [(1, "some text"), (2, None)])
    model = fit_toxicity_model(docs_df, table(spark, LABELS_SCHEMA, labels))
    scores = [row.score for row in score_toxicity(docs_df, model).collect()]
    assert scores == pytest.approx([score, score])


def test_held_out_precision_recall_and_calibration(spark, large_dir):
    labels_df = read_table(spark, large_dir, "labels")
    held_out_df = (
        toxicity_scores(spark, large_dir).where("held_out").join(labels_df, "doc_id")
    )
    n_true_positives, n_flagged, n_toxic, score_sum = held_out_df.agg(
        *map(
            F.sum, [F.col("predicted") * F.col("toxic"), "predicted", "toxic", "score"]
        )
    ).first()
    assert n_true_positives / n_flagged > 0.85 and n_true_positives / n_toxic > 0.85
    assert score_sum == pytest.approx(n_toxic, rel=0.15)
