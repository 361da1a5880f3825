"""Breadth-first search over a symmetric edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtally.operators.frames import union_all
from threadtally.operators.graph.edges import compute_out_degrees
from threadtally.operators.skew import SaltedRows
from threadtally.sources.scratch import ScratchSpace, materialize

HOPS_PER_CHECKPOINT = 5


def compute_hops_from_hub(edges: DataFrame) -> DataFrame:
    """Return ``(node, degree, hops)`` with the distance from the hub, or null if unreachable.

    The hub is the highest-degree node, with ties broken by lowest ID. There is no depth limit.

    Edges are symmetric, so a neighbour of the frontier is either unvisited or at most one level
    behind it. The search therefore tracks only the most recent levels instead of the full visited
    set. Zero-cost self-loops carry those levels forward, so each hop needs only one join.
    """
    with ScratchSpace(edges.sparkSession) as scratch:
        edges = scratch.keep(edges)
        nodes = scratch.keep(compute_out_degrees(edges))
        weighted_edges = edges.select("src", "dst", F.lit(1).alias("cost")).union(
            nodes.select("node", "node", F.lit(0))
        )
        hub = nodes.orderBy(F.desc("degree"), "node").limit(1)
        recent_levels = scratch.keep(hub.selectExpr("node AS src", "0 AS level"))
        visited = [recent_levels]
        depth = 0
        with SaltedRows.of(
            weighted_edges, "src", spread_by="dst"
        ).pinned() as out_edges:
            while not recent_levels.where("level = 0").isEmpty():
                reached = scratch.keep(_expand_frontier(recent_levels, out_edges))
                visited.append(_shift_levels(reached.where("level > 0"), depth))
                recent_levels = _shift_levels(reached, -HOPS_PER_CHECKPOINT).where(
                    "level >= -1"
                )
                depth += HOPS_PER_CHECKPOINT
        distances = union_all(visited).toDF("node", "hops")
        return materialize(nodes.join(distances, "node", "left"))


def _expand_frontier(levels: DataFrame, out_edges: SaltedRows) -> DataFrame:
    """Expand ``(src, level)`` rows by ``HOPS_PER_CHECKPOINT`` hops from the frontier at level 0."""
    for _ in range(HOPS_PER_CHECKPOINT):
        levels = (
            out_edges.join(levels)
            .where("cost = 0 OR level >= 0")
            .groupBy(F.col("dst").alias("src"))
            .agg(F.min(F.col("level") + F.col("cost")).alias("level"))
        )
    return levels


def _shift_levels(levels: DataFrame, offset: int) -> DataFrame:
    return levels.withColumn("level", F.col("level") + offset)
