"""Score text toxicity by distance-weighted k-nearest-neighbour voting over labelled examples.

At most ``max_examples`` labelled documents are sampled, which bounds the size of the index held by
each task. Document frequencies are computed over the full corpus, and scoring requires no shuffle.
Each score depends only on the document's text. Votes are calibrated to probabilities by Platt
scaling, fitted on out-of-fold votes with feature selection repeated for each fold.

Edge cases: a text that is null, empty or has no selected terms has no neighbours and is scored as
a vote of 0. If there are no examples, every score is 0. Examples are deduplicated. Every input row
produces one output row, even if its id is null or duplicated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtally.llm.arrays import iter_text_chunks
from threadtally.llm.documents import sample_labelled_texts
from threadtally.llm.toxicity.index import BlockMaxIndex
from threadtally.llm.toxicity.terms import (
    MIN_LIKELIHOOD_RATIO,
    TermCounts,
    count_terms,
    select_terms,
)
from threadtally.sources.scratch import ScratchSpace

MAX_EXAMPLES = 20_000
# Feature selection limits: maximum candidate terms, and minimum toxic examples containing each.
MAX_CANDIDATES = 20_000
MIN_TOXIC_EXAMPLES = 3
N_NEIGHBOURS = 10
N_FOLDS = 5
# Added to each distance so that an exact match has a finite weight.
DISTANCE_SMOOTHING = 0.25

_SCORES_SCHEMA = (
    "doc_id long, score double, "
    "evidence array<struct<doc_id: long, similarity: double, toxic: boolean>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Labelled examples indexed by hashed term, with the coefficients mapping votes to log odds."""

    vocabulary: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    is_toxic: np.ndarray
    intercept: float
    slope: float


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit the model. ``labels`` has ``doc_id`` and ``toxic`` (0 or 1) for a subset of ``docs``."""
    with ScratchSpace(docs.sparkSession) as scratch:
        examples = scratch.keep(
            sample_labelled_texts(docs, labels, "toxic", max_examples)
            .groupBy("text", (F.col("label") > 0).alias("toxic"))
            .agg(F.min("doc_id").cast("long").alias("doc_id"))
            .withColumn("key", F.xxhash64("doc_id", "text"))
        )
        metadata = examples.drop("text").toArrow().sort_by("key")
        is_toxic = metadata["toxic"].to_numpy().astype(bool)
        candidates = _find_candidate_terms(examples, is_toxic)
        counts = _count_example_terms(examples, candidates, metadata["key"].to_numpy())

    idf = _inverse_document_frequencies(docs, candidates)
    votes = np.zeros(len(is_toxic))
    for fold in range(N_FOLDS):
        is_train = np.arange(len(is_toxic)) % N_FOLDS != fold
        selected = counts.where(
            np.isin(counts.terms, select_terms(counts, is_toxic, is_train))
        )
        index = BlockMaxIndex(selected.where(is_train[selected.rows]), idf)
        held_out = selected.where(~is_train[selected.rows])
        for row, neighbours, cosines in index.neighbours(held_out, N_NEIGHBOURS):
            votes[row] = weighted_vote(cosines, is_toxic[neighbours])

    terms = select_terms(counts, is_toxic, np.ones_like(is_toxic))
    selected = counts.where(np.isin(counts.terms, terms))
    reindexed = replace(selected, terms=np.searchsorted(terms, selected.terms))
    return ToxicityModel(
        candidates[terms],
        BlockMaxIndex(reindexed, idf[terms]),
        metadata["doc_id"].to_numpy(),
        is_toxic,
        *platt_scaling(votes, is_toxic),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(doc_id, score, evidence)`` per row. Evidence lists neighbours, nearest first."""

    def score_chunk(chunk: pa.RecordBatch) -> dict:
        votes = np.zeros(len(chunk))
        n_matches = np.zeros(len(chunk) + 1, np.int32)
        matches = [(np.zeros(0, int), np.zeros(0))]
        counts = count_terms(chunk["text"], model.vocabulary)
        for row, neighbours, cosines in model.index.neighbours(counts, N_NEIGHBOURS):
            votes[row], n_matches[row + 1] = weighted_vote(
                cosines, model.is_toxic[neighbours]
            ), len(cosines)
            matches.append((neighbours, cosines))
        all_neighbours, cosines = map(np.concatenate, zip(*matches))
        evidence = pa.StructArray.from_arrays(
            [model.doc_ids[all_neighbours], cosines, model.is_toxic[all_neighbours]],
            ["doc_id", "similarity", "toxic"],
        )
        return {
            "doc_id": chunk["doc_id"],
            "score": _sigmoid(model.intercept + model.slope * votes),
            "evidence": pa.ListArray.from_arrays(
                np.cumsum(n_matches, dtype=np.int32), evidence
            ),
        }

    return _map_texts(
        docs.select(F.col("doc_id").cast("long"), "text"), score_chunk, _SCORES_SCHEMA
    )


def weighted_vote(cosines: np.ndarray, is_toxic: np.ndarray) -> float:
    """Return the weighted fraction of toxic neighbours, giving closer neighbours more weight.

    A non-toxic prior of weight 1 prevents a few distant neighbours from producing a high score.
    """
    weights = cosines / (1 - cosines + DISTANCE_SMOOTHING)
    return weights[is_toxic].sum() / (weights.sum() + 1)


def platt_scaling(votes: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Fit a logistic ``(intercept, slope)`` to Platt's smoothed labels using Newton's method."""
    if not len(votes):
        return -np.inf, 0.0
    n_toxic = is_toxic.sum()
    n_clean = (~is_toxic).sum()
    targets = np.where(is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    features = np.column_stack([np.ones(len(votes)), votes])
    coefficients, step = np.zeros(2), np.ones(2)
    while np.abs(step).max() > 1e-6:
        probs = _sigmoid(features @ coefficients)
        hessian = (features.T * probs * (1 - probs)) @ features
        step = np.linalg.lstsq(hessian, features.T @ (targets - probs))[0]
        # Damp the update, since a full Newton step can overshoot far from the optimum.
        coefficients += step / (1 + np.abs(features @ step).max())
    return float(coefficients[0]), float(coefficients[1])


def _find_candidate_terms(examples: DataFrame, is_toxic: np.ndarray) -> np.ndarray:
    """Return the sorted hashes of terms that are strongly overrepresented in toxic examples."""

    def count_chunk(chunk: pa.RecordBatch) -> dict:
        counts = count_terms(chunk["text"])
        terms, term_idx, n_docs = np.unique(
            counts.terms, return_inverse=True, return_counts=True
        )
        toxic_mask = chunk["toxic"].to_numpy(zero_copy_only=False)[counts.rows]
        n_toxic = np.bincount(term_idx[toxic_mask], minlength=len(terms))
        return {
            "term": terms.view(np.int64),
            "toxic": n_toxic,
            "clean": n_docs - n_toxic,
        }

    clean_per_toxic = float((~is_toxic).sum() / max(is_toxic.sum(), 1))
    candidates = (
        _map_texts(
            examples.select("toxic", "text"),
            count_chunk,
            "term long, toxic long, clean long",
        )
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(F.col("toxic") >= MIN_TOXIC_EXAMPLES)
        .where(
            F.col("toxic") * clean_per_toxic
            >= F.col("clean") * MIN_LIKELIHOOD_RATIO / 2
        )
        .orderBy(F.desc("toxic"), "term")
        .limit(MAX_CANDIDATES)
    )
    return np.sort(
        np.array([row.term for row in candidates.collect()], np.int64).view(np.uint64)
    )


def _count_example_terms(
    examples: DataFrame, vocabulary: np.ndarray, keys: np.ndarray
) -> TermCounts:
    """Count vocabulary terms in each example, with rows in the order of ``keys``."""

    def count_chunk(chunk: pa.RecordBatch) -> dict:
        counts = count_terms(chunk["text"], vocabulary)
        return {
            "key": chunk["key"].take(counts.rows),
            "term": counts.terms,
            "n": counts.counts,
        }

    entries = _map_texts(
        examples.select("key", "text"), count_chunk, "key long, term long, n long"
    )
    key, term, n = (
        entries.toArrow().sort_by([("key", "ascending"), ("term", "ascending")]).columns
    )
    return TermCounts(
        len(keys), np.searchsorted(keys, key), term.to_numpy(), n.to_numpy()
    )


def _inverse_document_frequencies(
    docs: DataFrame, vocabulary: np.ndarray
) -> np.ndarray:
    """Compute corpus-wide smoothed IDF: ``1 + ln((1 + documents) / (1 + document frequency))``."""

    def count_chunk(chunk: pa.RecordBatch) -> dict:
        terms, n_docs = np.unique(
            count_terms(chunk["text"], vocabulary).terms, return_counts=True
        )
        return {"term": terms, "n": n_docs}

    partial_counts = _map_texts(docs.select("text"), count_chunk, "term long, n long")
    doc_frequencies = np.zeros(len(vocabulary))
    for term, n_docs in partial_counts.groupBy("term").sum("n").collect():
        doc_frequencies[term] = n_docs
    return 1 + np.log((1 + docs.count()) / (1 + doc_frequencies))


def _map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (pa.record_batch(func(chunk)) for chunk in iter_text_chunks(batches))

    return df.withColumn("text", F.make_valid_utf8("text")).mapInArrow(
        map_batches, schema
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
