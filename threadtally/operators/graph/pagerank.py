"""Weighted PageRank with a fixed number of iterations (Page, Brin, Motwani and Winograd, 1999).

Each iteration uniformly redistributes the teleport mass and the scores of dangling nodes (nodes
without outgoing edges). Summing this mass would require a second pass per iteration. Instead, it
flows along edges into a virtual node, the *pool*, and each node's score is its own plus an equal
share of the pool's. The pool's transition probabilities are the average over all nodes. Each
iteration then needs only one join and one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtally.operators.frames import union_all
from threadtally.operators.skew import SaltedRows, salted_join
from threadtally.sources.scratch import ScratchSpace, materialize

ITERATIONS_PER_CHECKPOINT = 5
_MIN_NODE_ID = -(2**63)


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``(node, score)`` for ``(src, dst, weight)`` edges, starting from uniform scores."""
    if iterations < 1:
        raise ValueError("PageRank needs at least one iteration")
    with ScratchSpace(edges.sparkSession) as scratch:
        edges = scratch.keep(edges)
        endpoints = union_all(
            [edges.select("src", "weight"), edges.select(F.col("dst").alias("src"))]
        )
        nodes = scratch.keep(
            endpoints.groupBy("src").agg(F.sum("weight").alias("out_weight"))
        )
        n_nodes, pool_id = _get_node_count_and_unused_id(nodes)
        transitions = scratch.keep(
            _build_transitions(edges, nodes, n_nodes, pool_id, damping)
        )

        # All mass starts in the pool, so its transition probabilities are the first iteration's scores.
        scores = transitions.where(F.col("src") == pool_id).selectExpr(
            "dst AS src", "share AS score"
        )
        with SaltedRows.of(transitions, "src", spread_by="dst").pinned() as out_edges:
            for iteration in range(2, iterations + 1):
                scores = (
                    out_edges.join(scores)
                    .groupBy(F.col("dst").alias("src"))
                    .agg(F.sum(F.col("score") * F.col("share")).alias("score"))
                )
                if (
                    iteration % ITERATIONS_PER_CHECKPOINT == 0
                    or iteration == iterations
                ):
                    scores = scratch.keep(scores)

        pool_score = scores.where(F.col("src") == pool_id).agg(F.sum("score")).scalar()
        score = F.coalesce("score", F.lit(0.0)) + pool_score / max(n_nodes, 1)
        node_scores = nodes.join(scores, "src", "left")
        return materialize(
            node_scores.select(F.col("src").alias("node"), score.alias("score"))
        )


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, n_nodes: int, pool_id: int, damping: float
) -> DataFrame:
    """Return ``(src, dst, share)`` transition probabilities for all nodes and the pool."""
    pool_id_col = F.lit(pool_id).cast("bigint")
    edge_transitions = salted_join(edges, nodes, "src", spread_by="dst").select(
        "src", "dst", (damping * F.col("weight") / F.col("out_weight")).alias("share")
    )
    teleport_prob = F.when(F.col("out_weight").isNull(), 1.0).otherwise(1 - damping)
    node_transitions = edge_transitions.union(
        nodes.select("src", pool_id_col, teleport_prob)
    )
    pool_transitions = node_transitions.groupBy("dst").agg(
        (F.sum("share") / max(n_nodes, 1)).alias("share")
    )
    return node_transitions.union(pool_transitions.select(pool_id_col, "dst", "share"))


def _get_node_count_and_unused_id(nodes: DataFrame) -> tuple[int, int]:
    n_nodes, min_id = nodes.agg(F.count("*"), F.min("src")).first()
    if min_id != _MIN_NODE_ID:
        return n_nodes, (min_id or 0) - 1
    candidate_ids = nodes.select(F.try_add("src", F.lit(1)).alias("src"))
    return (
        n_nodes,
        candidate_ids.join(nodes, "src", "left_anti").agg(F.min("src")).first()[0],
    )
