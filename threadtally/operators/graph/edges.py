"""Edge tables built from replies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtally.functions.numbers import sum_where
from threadtally.operators.ordered import range_partition
from threadtally.operators.threads import get_replies_to_others


def build_reply_graph(posts: DataFrame, replies: DataFrame) -> DataFrame:
    """Return ``(src, dst, weight)`` edges weighted by the reply count from one user to another."""
    return (
        get_replies_to_others(posts, replies)
        .groupBy(F.col("replier_id").alias("src"), F.col("owner_id").alias("dst"))
        .agg(F.count("*").alias("weight"))
    )


def build_mutual_reply_graph(posts: DataFrame, replies: DataFrame) -> DataFrame:
    """Return symmetric ``(src, dst)`` edges for pairs of users who have replied to each other."""
    is_low_to_high = F.col("replier_id") < F.col("owner_id")
    return symmetrize_edges(
        get_replies_to_others(posts, replies)
        .groupBy(
            F.least("replier_id", "owner_id").alias("src"),
            F.greatest("replier_id", "owner_id").alias("dst"),
        )
        .agg((F.bool_or(is_low_to_high) & F.bool_or(~is_low_to_high)).alias("mutual"))
        .where("mutual")
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each ``(src, dst)`` edge and its reverse."""
    reverse_edge = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return edges.select(F.inline(F.array(F.struct("src", "dst"), reverse_edge)))


def compute_out_degrees(edges: DataFrame) -> DataFrame:
    """Return ``(node, degree)`` with the out-degree of each source node."""
    return edges.groupBy(F.col("src").alias("node")).agg(F.count("*").alias("degree"))


def reply_edges(posts: DataFrame, replies: DataFrame) -> DataFrame:
    """Return replier-owner pairs with reply counts in both directions and the replier's rank."""

    def aggregate_direction(replier_col: str, owner_col: str) -> Column:
        is_forward = F.col("replier_id") == F.col(replier_col)
        return F.struct(
            F.col(replier_col).alias("replier_id"),
            F.col(owner_col).alias("owner_id"),
            sum_where(is_forward, "count").alias("n_replies"),
            F.count_if(is_forward).alias("n_posts"),
            sum_where(~is_forward, "count").alias("n_replies_back"),
        )

    endpoint_cols = ["replier_id", "owner_id"]
    pairs = (
        get_replies_to_others(posts, replies)
        .groupBy(*endpoint_cols, "post_id")
        .count()
        .withColumns(
            {"low": F.least(*endpoint_cols), "high": F.greatest(*endpoint_cols)}
        )
        .groupBy("low", "high")
        .agg(
            F.array(
                aggregate_direction("low", "high"), aggregate_direction("high", "low")
            ).alias("directions")
        )
        .select(F.inline("directions"))
        .where(F.col("n_replies") > 0)
    )
    ordered_pairs = range_partition(
        pairs, F.desc("n_replies"), "replier_id", by=["owner_id"]
    )
    return ordered_pairs.numbered("replier_rank")
