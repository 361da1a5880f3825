"""Quality filtering by importance resampling (based on Xie, Santurkar, Ma and Liang, 2023).

Two generative models are fitted on hashed unigrams and bigrams, one on target text and one on the
full raw corpus. A document's importance weight is its target-to-raw likelihood ratio. Adding Gumbel
noise to the log weights and taking the top k gives a weighted sample without replacement.

Tokens are case-sensitive words and runs of punctuation. A token equal to its predecessor is mapped
to a shared repeat token, so repetition is captured regardless of the word.

Edge cases: null, empty or blank texts have a null weight and are never selected. If there is no
target text, all weights are 1. The noise is a hash of id, text and seed, so the sample is
deterministic across reruns and task retries. Rows with the same id and text count as one document,
and a null id is treated like any other id.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtally.llm.arrays import RaggedArray, iter_text_chunks
from threadtally.llm.documents import document_key
from threadtally.llm.tokens import ngram_hashes, split_words
from threadtally.operators.ordered import range_partition
from threadtally.sources.scratch import ScratchSpace

N_BUCKETS = 10_000
# Log weights of longer texts are normalised to this many n-grams so that length does not dominate.
PASSAGE_GRAMS = 256
# Mean pseudocount per bucket, distributed according to the raw model, to smooth a small target set.
PRIOR_GRAMS_PER_BUCKET = 2
# Maximum excess loss under the target model, in nats per n-gram, for a passage to be target-like.
TOLERANCE = 0.06

_BIGRAM_SALT = np.uint64(1)


class ImportanceModel(NamedTuple):
    """Per-bucket target-to-raw log ratios and the minimum log weight of a target-like text."""

    log_ratios: np.ndarray
    least_weight: float


def importance_resample(
    docs: DataFrame, target: DataFrame, k: int | None = None, seed: int = 0
) -> DataFrame:
    """Return ``(doc_id, n_grams, log_weight, sample_key, rank, kept)`` for each document.

    ``target`` holds examples of the target distribution in a ``text`` column. The top ``k``
    documents by sample key are marked as kept. ``k`` defaults to the number of target-like
    documents, so the sample acts as a filter sized to the high-quality part of the corpus.
    """
    sample = _resample(docs, fit_importance_model(docs, target), k, seed)
    return sample.select(
        "doc.doc_id", "n_grams", "log_weight", "sample_key", "rank", "kept"
    )


def filter_resampled(
    docs: DataFrame, target: DataFrame, k: int | None = None, seed: int = 0
) -> DataFrame:
    """Return the documents selected by ``importance_resample``.

    To avoid shuffling the text, sample keys are recomputed and compared with the k-th largest key.
    """
    model = fit_importance_model(docs, target)
    [min_key] = (
        _resample(docs, model, k, seed).where("kept").agg(F.min("sample_key")).first()
    )

    @F.arrow_udf("double")
    def log_weight(texts: pa.Array) -> pa.Array:
        return _score_texts(texts, model.log_ratios)["log_weight"]

    return docs.where(
        log_weight("text") + _gumbel_noise(document_key(), seed) >= F.lit(min_key)
    )


def fit_importance_model(raw: DataFrame, target: DataFrame) -> ImportanceModel:
    """Fit the raw and target n-gram models on their full datasets.

    A model fitted on few n-grams has excess loss even on unseen in-distribution text, so that
    expected loss is added to the tolerance.
    """
    raw_counts = _count_buckets(raw)
    target_counts = _count_buckets(target)
    raw_probs = (raw_counts + 1) / (raw_counts + 1).sum()
    smoothed_counts = target_counts + PRIOR_GRAMS_PER_BUCKET * N_BUCKETS * raw_probs
    sampling_loss = N_BUCKETS / (2 * smoothed_counts.sum())
    return ImportanceModel(
        np.log(smoothed_counts / smoothed_counts.sum() / raw_probs),
        float(-(TOLERANCE + sampling_loss) * PASSAGE_GRAMS),
    )


def gumbel_top_k(weights: DataFrame, k: int, seed: int) -> DataFrame:
    """Add ``sample_key``, ``rank`` and ``kept`` to rows with ``doc`` and ``log_weight``.

    Exact ranks come from a range-partitioned sort, which scales even if k is most of the corpus.
    """
    keyed = weights.withColumn(
        "sample_key", F.col("log_weight") + _gumbel_noise(F.col("doc"), seed)
    )
    ranked = range_partition(keyed, F.desc("sample_key"), "doc").numbered("rank")
    return ranked.withColumn("kept", F.isnotnull("sample_key") & (F.col("rank") <= k))


def hashed_ngrams(texts: pa.Array) -> Iterator[RaggedArray]:
    """Yield the unigram hash buckets of each text, followed by the bigram hash buckets."""
    tokens = split_words(texts, keep_symbols=True).hashes()
    is_repeat = tokens.values == np.roll(tokens.values, 1)
    is_repeat[tokens.offsets[:-1][tokens.sizes > 0]] = False
    unigrams = RaggedArray(
        np.where(is_repeat, _BIGRAM_SALT, tokens.values), tokens.offsets
    )
    for ngrams in (unigrams, ngram_hashes(unigrams, 2)):
        yield RaggedArray(
            ((ngrams.values >> 32) * N_BUCKETS >> 32).astype(np.intp), ngrams.offsets
        )


def _gumbel_noise(doc_key: Column, seed: int) -> Column:
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_key), 12)
    return -F.log(-F.log((bits + 0.5) / 2**52))


def _resample(
    docs: DataFrame, model: ImportanceModel, k: int | None, seed: int
) -> DataFrame:
    with ScratchSpace(docs.sparkSession) as scratch:
        weights = scratch.keep(_compute_log_weights(docs, model.log_ratios).distinct())
        if k is None:
            k = weights.where(F.col("log_weight") >= model.least_weight).count()
        return gumbel_top_k(weights, k, seed)


def _count_buckets(texts: DataFrame) -> np.ndarray:
    """Count n-grams per hash bucket across all texts, pre-aggregating within each partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(N_BUCKETS, np.int64)
        for chunk in iter_text_chunks(batches):
            for ngrams in hashed_ngrams(chunk["text"]):
                counts += np.bincount(ngrams.values, minlength=N_BUCKETS)
        yield pa.record_batch({"bucket": np.arange(N_BUCKETS), "n": counts})

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "bucket long, n long"
    )
    totals = np.zeros(N_BUCKETS)
    for bucket, total in partial_counts.groupBy("bucket").sum("n").collect():
        totals[bucket] = total
    return totals


def _compute_log_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Return ``(doc, n_grams, log_weight)`` for each row."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc": batch["doc"], **_score_texts(batch["text"], log_ratios)}
            )

    texts = docs.select(document_key(), "text")
    doc_type = texts.schema["doc"].dataType.simpleString()
    return texts.mapInArrow(
        score_batches, f"doc {doc_type}, n_grams long, log_weight double"
    )


def _score_texts(texts: pa.Array, log_ratios: np.ndarray) -> dict[str, pa.Array]:
    """Compute ``n_grams`` and ``log_weight`` for each text. Results do not depend on batching."""
    sums = [np.zeros((2, 0))]
    for chunk in iter_text_chunks([pa.record_batch({"text": texts})]):
        sums.append(np.zeros((2, len(chunk))))
        for ngrams in hashed_ngrams(chunk["text"]):
            total = np.bincount(
                ngrams.row_numbers(), log_ratios[ngrams.values], len(chunk)
            )
            sums[-1] += [ngrams.sizes, total]
    n_grams, total = np.hstack(sums)
    return {
        "n_grams": pa.array(n_grams.astype(np.int64)),
        "log_weight": pa.array(
            total / np.maximum(n_grams / PASSAGE_GRAMS, 1), mask=n_grams == 0
        ),
    }
