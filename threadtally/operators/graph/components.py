"""Connected components by randomised contraction (based on Bögeholz, Brand and Todor, 2020).

In each iteration, every node is assigned to the node with the minimum hash within a few hops, and
the edges between the resulting groups form the next iteration's graph. The graph shrinks by a
constant factor on average regardless of topology, so a path of n nodes needs about log n iterations
rather than n.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtally.operators.graph.edges import symmetrize_edges
from threadtally.operators.graph.groups import contract_edges, apply_group_merges
from threadtally.operators.skew import SaltedRows, salted_join
from threadtally.sources.scratch import ScratchSpace, materialize

STEPS_PER_ITERATION = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component_id, component_size)``, using each component's minimum node ID.

    The ``(src, dst)`` edges are treated as undirected. A node with only a self-loop forms a
    singleton component.
    """
    with ScratchSpace(edges.sparkSession) as scratch:
        groups = _merge_neighbours(scratch.keep(symmetrize_edges(edges)), scratch)
        components = groups.groupBy("group").agg(
            F.min("node").alias("component_id"), F.count("*").alias("component_size")
        )
        return materialize(
            salted_join(groups, components, "group", spread_by="node").drop("group")
        )


def _merge_neighbours(
    graph: DataFrame, scratch: ScratchSpace, iteration: int = 0
) -> DataFrame:
    """Recursively contract the graph and return ``(node, group)`` with one group per component."""
    groups = _pick_representatives(graph, scratch, seed=iteration)
    contracted = scratch.keep(
        contract_edges(graph, groups).where("src <> dst").distinct()
    )
    if contracted.isEmpty():
        return groups
    return scratch.keep(
        apply_group_merges(
            groups, _merge_neighbours(contracted, scratch, iteration + 1)
        )
    )


def _pick_representatives(
    graph: DataFrame, scratch: ScratchSpace, seed: int
) -> DataFrame:
    """Return ``(node, group)``, using the minimum-hash node within ``STEPS_PER_ITERATION`` hops."""

    def hash_node(node: Column | str) -> Column:
        return F.xxhash64(F.lit(str(seed)), node)

    def propagate_labels(messages: DataFrame, label: Column | str) -> DataFrame:
        min_hash_label = F.min_by(label, hash_node(label)).alias("group")
        return messages.groupBy(F.col("dst").alias("src")).agg(min_hash_label)

    with SaltedRows.of(graph, "src", spread_by="dst").pinned() as out_edges:
        min_hash_endpoint = F.when(
            hash_node("src") < hash_node("dst"), F.col("src")
        ).otherwise(F.col("dst"))
        labels = propagate_labels(graph, min_hash_endpoint)
        for _ in range(STEPS_PER_ITERATION - 1):
            labels = propagate_labels(out_edges.join(labels), "group")
        return scratch.keep(labels.withColumnRenamed("src", "node"))
