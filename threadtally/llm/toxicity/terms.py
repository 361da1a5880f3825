"""Term extraction and feature selection for separating toxic examples from clean ones.

A few abusive words barely affect the cosine similarity of two long texts, so with the full
vocabulary the nearest neighbors only share a topic. Texts are therefore compared on selected terms.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from threadtally.llm.arrays import RaggedArray
from threadtally.llm.tokens import split_words

# Word prefixes of these byte lengths are also terms, acting as stems that match other inflections.
STEM_BYTES = (4, 5, 6, 7, 8)
MAX_TERMS = 2000
# Minimum ratio of a term's likelihood in toxic texts to its likelihood in clean texts.
MIN_LIKELIHOOD_RATIO = 25
# Minimum G-test (log-likelihood ratio) statistic. About 1 term in 10,000 reaches it by chance.
MIN_G_STATISTIC = 15
# A toxic example is covered, and no longer affects selection, once it has this many selected terms.
# Otherwise a few near-duplicates of one toxic text would make all its rare words look abusive.
TERMS_PER_EXAMPLE = 12

_FILTER_BITS = 20


@dataclass(frozen=True)
class TermCounts:
    """Sparse document-term count matrix in COO format, sorted by row and then by term."""

    n_rows: int
    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    def where(self, mask: np.ndarray) -> TermCounts:
        return TermCounts(
            self.n_rows, self.rows[mask], self.terms[mask], self.counts[mask]
        )


def term_hashes(texts: pa.Array) -> Iterator[RaggedArray]:
    """Yield the hashes of each text's lowercased words, then the hashes for each stem length."""
    words = split_words(pc.utf8_lower(texts))
    yield words.hashes()
    yield from map(words.prefix_hashes, STEM_BYTES)


def count_terms(texts: pa.Array, vocabulary: np.ndarray | None = None) -> TermCounts:
    """Count all terms by hash or, given a sorted vocabulary, only its terms by index."""
    occurrences = [
        _find_term_occurrences(hashes, vocabulary) for hashes in term_hashes(texts)
    ]
    rows, terms = map(np.concatenate, zip(*occurrences))
    unique_terms, term_indices = np.unique(terms, return_inverse=True)
    keys, counts = np.unique(rows << 32 | term_indices, return_counts=True)
    return TermCounts(len(texts), keys >> 32, unique_terms[keys & 0xFFFFFFFF], counts)


def select_terms(
    counts: TermCounts, is_toxic: np.ndarray, is_train: np.ndarray
) -> np.ndarray:
    """Greedily select the terms that best predict the toxic examples not yet covered.

    Only the examples in the ``is_train`` mask are considered.
    """
    n_terms = counts.terms.max(initial=0) + 1
    is_uncovered = is_train & is_toxic
    is_clean = is_train & ~is_toxic
    clean_freq = np.bincount(counts.terms[is_clean[counts.rows]], minlength=n_terms)
    coverage = np.zeros(counts.n_rows, int)
    selected = []
    while len(selected) < MAX_TERMS:
        counts = counts.where(is_uncovered[counts.rows])
        uncovered_freq = np.bincount(counts.terms, minlength=n_terms)
        scores = _g_statistic(
            uncovered_freq, is_uncovered.sum(), clean_freq, is_clean.sum()
        )
        if scores.max() < MIN_G_STATISTIC:
            break
        selected.append(scores.argmax())
        coverage[counts.rows[counts.terms == selected[-1]]] += 1
        is_uncovered &= coverage < TERMS_PER_EXAMPLE
        counts = counts.where(counts.terms != selected[-1])
    return np.sort(np.array(selected, int))


def _find_term_occurrences(
    hashes: RaggedArray, vocabulary: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    if vocabulary is None:
        return hashes.row_numbers(), hashes.values
    # Prefilter on the high bits so that nearly all hashes skip the binary search.
    prefix_filter = np.zeros(2**_FILTER_BITS, bool)
    prefix_filter[vocabulary >> 64 - _FILTER_BITS] = True
    positions = np.flatnonzero(
        prefix_filter[(hashes.values >> 64 - _FILTER_BITS).view(np.int64)]
    )
    terms = np.searchsorted(vocabulary, hashes.values[positions], "right") - 1
    is_known = vocabulary[terms] == hashes.values[positions]
    return (
        np.searchsorted(hashes.offsets, positions[is_known], "right") - 1,
        terms[is_known],
    )


def _g_statistic(
    toxic_freq: np.ndarray, n_toxic: int, clean_freq: np.ndarray, n_clean: int
) -> np.ndarray:
    """Compute each term's G statistic from document frequencies; 0 below MIN_LIKELIHOOD_RATIO."""

    def log_likelihood(toxic: np.ndarray | int, clean: np.ndarray | int) -> np.ndarray:
        total = np.maximum(toxic + clean, 1)
        return sum(
            count * np.log(np.maximum(count, 1) / total) for count in (toxic, clean)
        )

    with_term = log_likelihood(toxic_freq, clean_freq)
    without_term = log_likelihood(n_toxic - toxic_freq, n_clean - clean_freq)
    meets_ratio = toxic_freq * n_clean >= MIN_LIKELIHOOD_RATIO * clean_freq * n_toxic
    return np.where(
        meets_ratio,
        2 * (with_term + without_term - log_likelihood(n_toxic, n_clean)),
        0,
    )
