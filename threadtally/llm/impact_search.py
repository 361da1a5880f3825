"""Exact top-k search by inner product, with an impact-ordered, score-at-a-time index.

Vectors are hash-partitioned by id into shards, and queries into blocks, so duplicate vectors are
distributed evenly. Each (shard, block) pair is processed by one task, which indexes the shard and
returns k rows per query. Shard results are merged by a top-k that Spark applies before the shuffle.

Edge cases: rows with a null id, vector or component are ignored. Shorter vectors are zero-padded.
For duplicate ids, the lexicographically smallest vector is used. Ties go to the smaller id. An
error is raised if one of a shard's top scores overflows 64 bits.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadtally.llm.arrays import RaggedArray

SHARD_VECTORS = 4096
BLOCK_QUERIES = 4096
IMPACT_LEVELS = 32
# Maximum number of early termination checks while scanning the postings for a query.
MAX_EARLY_STOP_CHECKS = 12


class SearchResult(NamedTuple):
    """The top rows of a search, their exact scores and the number of postings read."""

    rows: np.ndarray
    scores: np.ndarray
    n_read: int


class ImpactIndex:
    """An inverted index of integer vectors, with a segment per dimension, sign and impact level."""

    def __init__(self, vectors: np.ndarray, n_levels: int = IMPACT_LEVELS):
        self.vectors = vectors
        self.largest = np.abs(vectors.astype(float)).max(axis=0, initial=0)
        rows, dimensions = np.nonzero(vectors)
        values = vectors[rows, dimensions]
        levels = values // (int(self.largest.max(initial=0)) // n_levels + 1)
        segment_ids = dimensions * 4 * n_levels + levels
        order = np.argsort(segment_ids, kind="stable")
        _, starts, sizes = np.unique(
            segment_ids[order], return_index=True, return_counts=True
        )
        self.postings = RaggedArray.of_sizes(rows[order], sizes)
        self.dimension = dimensions[order][starts]
        self.low = np.minimum.reduceat(values[order], starts)
        self.high = np.maximum.reduceat(values[order], starts)

    def search(self, query: np.ndarray, k: int) -> SearchResult:
        """Return the top ``k`` rows by inner product, breaking ties by lowest row index.

        Segments are read in descending impact order, each adding its maximum contribution to its
        rows' accumulators. A row's score is then bounded by its accumulator plus the highest unread
        impact of each dimension. Rows whose upper bound is below k exact scores are pruned. The
        scan stops once rescoring the candidates is cheaper than reading the remaining postings.
        """
        if np.abs(query.astype(float)) @ self.largest >= 2.0**62:
            # The bounds could overflow, so fall back to Python's arbitrary-precision integers.
            query = query.astype(object)
        weights = query[self.dimension]
        impacts = np.maximum(weights * self.low, weights * self.high)
        queue = np.argsort(-np.abs(impacts))[: np.count_nonzero(impacts)]
        offsets = np.concatenate([[0], np.cumsum(self.postings.sizes[queue])])
        n_postings = offsets[-1]

        accumulators = np.zeros(len(self.vectors), query.dtype)
        cursor = 0
        for attempt in range(1, MAX_EARLY_STOP_CHECKS + 1):
            stop = np.searchsorted(
                offsets, n_postings * attempt // MAX_EARLY_STOP_CHECKS
            )
            batch = self.postings.take(queue[cursor:stop])
            np.add.at(
                accumulators,
                batch.values,
                np.repeat(impacts[queue[cursor:stop]], batch.sizes),
            )
            cursor = stop
            unread_impacts = np.zeros_like(query)
            np.maximum.at(
                unread_impacts, self.dimension[queue[cursor:]], impacts[queue[cursor:]]
            )
            top_rows = np.argpartition(-accumulators, min(k, len(accumulators)) - 1)[:k]
            threshold = (self.vectors[top_rows] @ query).min()
            candidates = np.flatnonzero(
                accumulators + unread_impacts.sum() >= threshold
            )
            if (len(candidates) - k) * np.count_nonzero(query) <= n_postings - offsets[
                cursor
            ]:
                break
        scores = self.vectors[candidates] @ query
        top_k = np.argsort(-scores, kind="stable")[:k]
        return SearchResult(candidates[top_k], scores[top_k], int(offsets[cursor]))


def quantise(vector: Column | str, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``, or to null if it is not finite."""

    def quantise_component(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < math.inf, F.floor(value * scale))

    return F.transform(vector, quantise_component)


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    shard_vectors: int = SHARD_VECTORS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's top ``k`` candidates.

    Both inputs need the columns ``vec_id`` and ``vector``, an integer array. Ranks start at 1.
    """

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        results = [np.zeros((3, 0), np.int64)]
        if len(block) and len(shard):
            (query_ids, query_vectors), (vec_ids, vectors) = _to_matrices(block, shard)
            index = ImpactIndex(vectors)
            for query_id, query in zip(query_ids, query_vectors):
                rows, scores, _ = index.search(query, k + skip_own_id)
                if skip_own_id:
                    is_other_id = vec_ids[rows] != query_id
                    rows = rows[is_other_id]
                    scores = scores[is_other_id]
                results.append(
                    [
                        np.full(len(rows), query_id),
                        vec_ids[rows],
                        scores.astype(np.int64),
                    ]
                )
        return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])

    n_partitions = {
        "block": max(math.ceil(queries.count() / block_queries), 1),
        "shard": max(math.ceil(candidates.count() / shard_vectors), 1),
    }

    def partition_and_replicate(
        df: DataFrame, partition_col: str, replica_col: str
    ) -> DataFrame:
        return df.where(F.isnotnull("vec_id") & ~F.exists("vector", F.isnull)).select(
            F.col("vec_id").cast("long"),
            F.col("vector").cast("array<long>"),
            F.pmod(F.xxhash64("vec_id"), n_partitions[partition_col])
            .cast("int")
            .alias(partition_col),
            F.explode(F.sequence(F.lit(0), F.lit(n_partitions[replica_col] - 1))).alias(
                replica_col
            ),
        )

    hits = (
        partition_and_replicate(queries, "block", "shard")
        .groupBy(*n_partitions)
        .cogroup(
            partition_and_replicate(candidates, "shard", "block").groupBy(*n_partitions)
        )
        .applyInArrow(search_shard, "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _to_matrices(*tables: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each table's sorted distinct ids and their vectors, zero-padded to a common length."""
    vectors = [
        RaggedArray.of_lists(table["vector"].combine_chunks()) for table in tables
    ]
    width = max(ragged.sizes.max() for ragged in vectors)
    result = []
    for table, ragged in zip(tables, vectors):
        matrix = np.zeros((len(table), width), np.int64)
        matrix[np.arange(width) < ragged.sizes[:, None]] = ragged.values
        rows = np.unique(np.column_stack([table["vec_id"].to_numpy(), matrix]), axis=0)
        ids, first_indices = np.unique(rows[:, 0], return_index=True)
        result.append((ids, rows[first_indices, 1:]))
    return result
