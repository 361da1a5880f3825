"""Recommend authors that a user has not yet replied to but is likely to.

A user's *circle* is their strongest contact plus all other users with the same strongest contact.
An author's score is the circle's total tie strength to them, weighted by their audience size.
Authors with no ties to the circle rank last, ordered by audience size alone.

All members of a circle share one ranking, which avoids a cross join of users. Each user reads only
enough of it to fill their recommendations after excluding authors they have replied to. This yields
the exact top-k candidates at a cost linear in the number of edges.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadtally.functions.numbers import integer_divide
from threadtally.functions.times import timestamp_literal
from threadtally.operators.frames import union_all
from threadtally.operators.graph.edges import build_reply_graph
from threadtally.operators.ordered import range_partition
from threadtally.operators.skew import salted_join
from threadtally.sources.scratch import materialize

# Page size, in authors, for ranking lookups.
_PAGE = 16


def recommend_authors(
    posts: DataFrame, replies: DataFrame, cutoff: datetime, top_k: int = 10
) -> DataFrame:
    """Return ``(user_id, rank, owner_id)`` for users who replied to others before ``cutoff``."""
    edges = build_reply_graph(
        posts, replies.where(F.col("posted") < timestamp_literal(cutoff))
    )
    ties = materialize(_compute_tie_strengths(edges))
    users = materialize(
        ties.groupBy("user_id").agg(
            F.max(F.struct("tie", "owner_id")).owner_id.alias("circle"),
            F.count_if("answered").alias("n_answered"),
            F.count_if("was_answered").alias("audience"),
        )
    )
    # Over-fetch: at worst, a ranking starts with the user and every author they have replied to.
    target_users = users.where(F.col("n_answered") > 0).select(
        "user_id", "circle", (F.col("n_answered") + 1 + top_k).alias("depth")
    )
    candidates = _get_top_candidates(target_users, _rank_authors(ties, users))
    # Spark applies the per-user top-k limit before the shuffle for this window.
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(*_ranking_order()))
    return (
        candidates.where(F.col("user_id") != F.col("owner_id"))
        .groupBy("user_id", "owner_id")
        .agg(F.max("score").alias("score"), F.max("audience").alias("audience"))
        .join(ties.where("answered"), ["user_id", "owner_id"], "left_anti")
        .select("user_id", rank.alias("rank"), "owner_id")
        .where(F.col("rank") <= top_k)
    )


def _compute_tie_strengths(edges: DataFrame) -> DataFrame:
    """Compute the ``tie`` strength between each user and contact from replies in both directions.

    Strengths are decimals, so their sums are exact and near-equal scores rank deterministically.
    """

    def orient_edge(user_column: str, contact_column: str) -> Column:
        sent = F.lit(user_column == "src").alias("sent")
        return F.struct(
            F.col(user_column).alias("user_id"),
            F.col(contact_column).alias("owner_id"),
            sent,
        )

    both_directions = F.inline(
        F.array(orient_edge("src", "dst"), orient_edge("dst", "src"))
    )
    return (
        edges.select(both_directions, "weight")
        .groupBy("user_id", "owner_id")
        .agg(
            F.sum(F.log1p("weight").cast("decimal(8, 6)")).alias("tie"),
            F.bool_or("sent").alias("answered"),
            F.bool_or(~F.col("sent")).alias("was_answered"),
        )
    )


def _rank_authors(ties: DataFrame, users: DataFrame) -> DataFrame:
    """Rank authors within each circle as ``place``. The null circle holds the global ranking."""
    member_ties = salted_join(ties, users, "user_id", spread_by="owner_id")
    hub_ties = ties.withColumn("circle", F.col("user_id"))
    grouped_ties = union_all([member_ties, hub_ties]).groupBy("circle", "owner_id")
    authors = users.where(F.col("audience") > 0).selectExpr(
        "user_id AS owner_id", "audience"
    )
    scored = salted_join(
        materialize(grouped_ties.agg(F.sum("tie").alias("ties"))),
        authors,
        "owner_id",
        spread_by="circle",
    ).withColumn("score", F.col("ties") * F.sqrt("audience"))
    return range_partition(
        union_all([scored, authors]), *_ranking_order(), by=["circle"]
    ).numbered("place")


def _get_top_candidates(target_users: DataFrame, rankings: DataFrame) -> DataFrame:
    """Return each user's top ``depth`` authors from both their circle's and the global ranking."""

    def get_page_index(rank_column: str) -> Column:
        return integer_divide(F.col(rank_column) - 1, _PAGE)

    page_key = F.concat_ws(" ", "page", "circle").alias("page_key")
    pages = (
        rankings.withColumn("page", get_page_index("place"))
        .groupBy(page_key)
        .agg(
            F.collect_list(F.struct("place", "owner_id", "score", "audience")).alias(
                "authors"
            )
        )
    )
    page_requests = (
        target_users.withColumn("circle", F.explode(F.array("circle", F.lit(None))))
        .withColumn("page", F.explode(F.sequence(F.lit(0), get_page_index("depth"))))
        .select("user_id", "depth", page_key)
    )
    return (
        salted_join(page_requests, pages, "page_key", spread_by="user_id")
        .select("user_id", "depth", F.inline("authors"))
        .where(F.col("place") <= F.col("depth"))
    )


def _ranking_order() -> list[Column]:
    return [F.desc_nulls_last("score"), F.desc("audience"), F.asc("owner_id")]
