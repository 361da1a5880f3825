"""Helpers for applying ``(node, group)`` assignments to symmetric edges and merging groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtally.operators.skew import find_hot_keys, salted_join


def with_endpoint_groups(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Add ``src_group`` and ``dst_group``. Edges are symmetric, so both joins share hot keys."""
    hot_keys = find_hot_keys(edges, "src")
    for endpoint, other_endpoint in (("src", "dst"), ("dst", "src")):
        lookup = groups.select(
            F.col("node").alias(endpoint), F.col("group").alias(f"{endpoint}_group")
        )
        edges = salted_join(
            edges, lookup, endpoint, spread_by=other_endpoint, salts=hot_keys
        )
    return edges


def contract_edges(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their group IDs."""
    group_edges = with_endpoint_groups(edges, groups).drop("src", "dst")
    return group_edges.withColumnsRenamed({"src_group": "src", "dst_group": "dst"})


def apply_group_merges(groups: DataFrame, merges: DataFrame) -> DataFrame:
    """Remap each node's group using ``merges``, leaving unmatched groups unchanged."""
    lookup = merges.select(F.col("node").alias("group"), F.col("group").alias("merged"))
    joined = salted_join(groups, lookup, "group", spread_by="node", how="left")
    return joined.select("node", F.coalesce("merged", "group").alias("group"))
