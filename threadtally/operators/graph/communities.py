"""Community detection using a parallel variant of the Louvain method (Blondel et al., 2008).

Each node moves to the neighbouring group with the highest modularity gain. After convergence, each
group is contracted into a node of a coarser graph and the process repeats. During uncoarsening,
local moving runs again at each finer level, starting from the merged groups (Rotta and Noack,
2011). This multilevel refinement corrects the many nodes misassigned while groups were still small.

Updates are synchronous, so two neighbours could swap groups indefinitely. To prevent oscillation, a
node moves to a smaller group only with a fixed probability, and never in the first iteration.
Hashes replace random numbers, so the result is deterministic for a given set of edges.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtally.functions.numbers import WIDE_INTEGER, sum_where
from threadtally.operators.graph.components import connected_components
from threadtally.operators.graph.edges import compute_out_degrees
from threadtally.operators.graph.groups import (
    contract_edges,
    apply_group_merges,
    with_endpoint_groups,
)
from threadtally.operators.skew import SaltedRows, salted_join
from threadtally.sources.scratch import ScratchSpace, materialize

# Local moving has converged when the modularity gain is at or below this threshold.
TOLERANCE = 0.002
# Probability, in percent, that a node is allowed to move to a smaller group.
DOWNWARD_PERCENT = 65


def find_communities(edges: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Return ``(node, degree, community_id)`` for a symmetric edge table.

    ``community_id`` is the community's minimum node ID. Every community is connected: groups that
    become disconnected during local moving are split at the end, which can only increase modularity.
    """
    with ScratchSpace(edges.sparkSession) as scratch:
        edges = scratch.keep(edges.select("src", "dst"))
        nodes = materialize(compute_out_degrees(edges))
        # A self-loop stores a node's internal weight and makes its current group a candidate.
        graph = edges.withColumn("weight", F.lit(1)).union(
            nodes.select("node", "node", F.lit(0))
        )
        groups, _ = _cluster_nodes(graph, edges.count(), tolerance, scratch)
        internal_edges = with_endpoint_groups(graph, groups).where(
            "src_group = dst_group"
        )
        components = connected_components(internal_edges)
    return nodes.join(
        components.select("node", F.col("component_id").alias("community_id")), "node"
    )


def _cluster_nodes(
    graph: DataFrame, total_weight: int, tolerance: float, scratch: ScratchSpace
) -> tuple[DataFrame, bool]:
    """Recursively cluster this level and all coarser levels.

    Return the ``(node, group)`` assignments and whether the modularity gain exceeded ``tolerance``.
    """
    singletons = scratch.keep(
        graph.groupBy(F.col("src").alias("node"))
        .agg(F.sum("weight").alias("degree"))
        .withColumn("group", F.col("node"))
    )
    if not total_weight:
        return singletons, False
    with SaltedRows.of(graph, "src", spread_by="dst").pinned() as out_edges:
        groups, gain = _move_nodes(
            out_edges, singletons, total_weight, tolerance, scratch
        )
        if gain <= tolerance:
            return groups, False
        grouped_edges = contract_edges(graph, groups).groupBy("src", "dst")
        coarse_graph = scratch.keep(grouped_edges.agg(F.sum("weight").alias("weight")))
        merges, has_improved = _cluster_nodes(
            coarse_graph, total_weight, tolerance, scratch
        )
        if has_improved:
            merged = scratch.keep(
                apply_group_merges(groups, merges).join(
                    singletons.drop("group"), "node"
                )
            )
            groups, _ = _move_nodes(out_edges, merged, total_weight, tolerance, scratch)
    return groups, True


def _move_nodes(
    out_edges: SaltedRows,
    groups: DataFrame,
    total_weight: int,
    tolerance: float,
    scratch: ScratchSpace,
) -> tuple[DataFrame, float]:
    """Run local moving; return the best ``(node, degree, group)`` table and its modularity gain."""
    history: list[tuple[float, DataFrame]] = []
    for iteration in count():
        moves = scratch.keep(
            _choose_next_groups(out_edges, groups, total_weight, iteration)
        )
        modularity, potential_gain = _compute_modularity_and_gain(moves, total_weight)
        # The first moves only seed the groups and may not improve modularity.
        has_stalled = iteration > 1 and modularity - history[-1][0] <= tolerance
        history.append((modularity, groups))
        if has_stalled or potential_gain <= tolerance:
            break
        groups = moves.select("node", "degree", "group")
    modularity, best_groups = max(history, key=lambda entry: entry[0])
    return best_groups, modularity - history[0][0]


def _choose_next_groups(
    out_edges: SaltedRows, groups: DataFrame, total_weight: int, iteration: int
) -> DataFrame:
    """Return each node's next ``group`` and the terms summed by ``_compute_modularity_and_gain``."""
    volumes = groups.groupBy("group").agg(F.sum("degree").alias("volume"))
    assignments = salted_join(groups, volumes, "group", spread_by="node")
    neighbour_weight = sum_where(F.expr("src <> dst"), "weight")
    candidates = (
        out_edges.join(assignments.withColumnRenamed("node", "src"))
        .groupBy(F.col("dst").alias("node"), "group", "volume")
        .agg(F.sum("weight").alias("weight"), neighbour_weight.alias("ties"))
    )
    current_groups = assignments.withColumnsRenamed(
        {"group": "home", "volume": "home_volume"}
    )

    is_current = F.expr("group = home")
    is_larger = F.expr("(volume, xxhash64(group)) >= (home_volume, xxhash64(home))")
    hash_bucket = F.pmod(F.xxhash64(F.lit(str(iteration)), "node"), 100)
    allow_smaller = hash_bucket < (DOWNWARD_PERCENT if iteration else 0)
    volume_without_node = F.expr("if(group = home, volume - degree, volume)")
    score = F.col("worth")
    destination = F.when(is_larger | allow_smaller, F.col("group")).otherwise(
        F.col("home")
    )
    best_move = F.max(
        F.struct(
            score, is_current, F.xxhash64("group"), destination.alias("destination")
        )
    )
    return (
        salted_join(
            candidates, current_groups, "node", spread_by="group", salts=out_edges.salts
        )
        .withColumn(
            "worth",
            F.col("ties") - F.col("degree") * (volume_without_node / total_weight),
        )
        .groupBy("node", "degree", "home_volume")
        .agg(
            best_move.destination.alias("group"),
            sum_where(is_current, "weight").alias("inside"),
            (F.max(score) - sum_where(is_current, score))
            .cast("decimal(24, 6)")
            .alias("potential"),
        )
    )


def _compute_modularity_and_gain(
    moves: DataFrame, total_weight: int
) -> tuple[float, float]:
    """Return the pre-move modularity and the summed gain of each node's best move in isolation.

    The sums use exact arithmetic, so the stopping point is deterministic.
    """
    squared_volume_sum = F.sum(
        F.col("degree").cast(WIDE_INTEGER) * F.col("home_volume")
    )
    sums = moves.agg(F.sum("inside"), squared_volume_sum, F.sum("potential")).first()
    internal_fraction, expected_weight, potential_gain = (
        float(value) / total_weight for value in sums
    )
    return internal_fraction - expected_weight / total_weight, 2 * potential_gain
