"""Exact nearest-neighbour search by TF-IDF cosine similarity, using a block-max inverted index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from threadtally.llm.arrays import concat_ranges
from threadtally.llm.toxicity.terms import TermCounts

BLOCK_ROWS = 32


class BlockMaxIndex:
    """Posting lists split into row-aligned blocks, each storing its maximum weight.

    The query-weighted sum of these maxima is an upper bound on any similarity in a block. Blocks
    are scored in descending order of that bound until no remaining block can reach the top k.
    """

    def __init__(
        self, examples: TermCounts, idf: np.ndarray, block_rows: int = BLOCK_ROWS
    ):
        self.idf = idf
        weights = tf_idf(examples, idf)
        # Cluster examples by their highest-weighted term to tighten the upper bounds.
        weight_order = np.argsort(-weights, kind="stable")
        rows, first_idx = np.unique(examples.rows[weight_order], return_index=True)
        self.row_at = rows[
            np.lexsort([first_idx, examples.terms[weight_order[first_idx]]])
        ]
        position_by_row = np.zeros(examples.n_rows, int)
        position_by_row[self.row_at] = np.arange(len(self.row_at))

        positions = position_by_row[examples.rows]
        self.n_blocks = len(self.row_at) // block_rows + 1
        block_keys = examples.terms * self.n_blocks + positions // block_rows
        order = np.argsort(block_keys, kind="stable")
        self.places = positions[order]
        self.weights = weights[order]
        keys, self.starts, self.sizes = np.unique(
            block_keys[order], return_index=True, return_counts=True
        )
        self.block = keys % self.n_blocks
        self.block_max = np.maximum.reduceat(self.weights, self.starts)
        self.first_of_term = np.searchsorted(
            keys, np.arange(len(idf) + 1) * self.n_blocks
        )

    def neighbours(
        self, queries: TermCounts, k: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(row, example rows, cosines)`` for each query with at least one term."""
        weights = tf_idf(queries, self.idf)
        rows, starts, sizes = np.unique(
            queries.rows, return_index=True, return_counts=True
        )
        for row, start, end in zip(rows, starts, starts + sizes):
            yield row, *self.search(queries.terms[start:end], weights[start:end], k)

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return up to ``k`` nearest examples with positive cosine, breaking ties by lowest row."""
        n_entries = self.first_of_term[terms + 1] - self.first_of_term[terms]
        entries = concat_ranges(self.first_of_term[terms], n_entries)
        query_weights = np.repeat(weights, n_entries)
        blocks = self.block[entries]
        # Bounds and cosines are summed in the same order, so rounding cannot invalidate a bound.
        upper_bounds = np.bincount(
            blocks, query_weights * self.block_max[entries], self.n_blocks
        )

        rows, cosines = np.zeros(0, int), np.zeros(0)
        pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        batch_size = 4
        while len(pending_blocks):
            mask = np.zeros(self.n_blocks, bool)
            mask[pending_blocks[:batch_size]] = True
            new_rows, new_cosines = self._score(
                entries[mask[blocks]], query_weights[mask[blocks]]
            )
            rows = np.append(rows, new_rows)
            cosines = np.append(cosines, new_cosines)
            top_k = np.lexsort([rows, -cosines])[:k]
            rows, cosines = rows[top_k], cosines[top_k]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = 2 * batch_size
            if len(rows) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= cosines[-1]
                ]
        return rows, np.minimum(cosines, 1)

    def _score(
        self, entries: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        sizes = self.sizes[entries]
        postings = concat_ranges(self.starts[entries], sizes)
        products = np.repeat(query_weights, sizes) * self.weights[postings]
        scores = np.bincount(self.places[postings], products)
        positions = np.flatnonzero(scores)
        return self.row_at[positions], scores[positions]


def tf_idf(term_counts: TermCounts, idf: np.ndarray) -> np.ndarray:
    """Compute ``(1 + ln count) * idf`` for each entry, L2-normalised per row."""
    weights = (1 + np.log(term_counts.counts)) * idf[term_counts.terms]
    return (
        weights / np.sqrt(np.bincount(term_counts.rows, weights**2))[term_counts.rows]
    )
