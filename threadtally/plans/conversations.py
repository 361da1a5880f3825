"""Queries for thread metrics and reply graph analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadtally.operators import sketches, threads
from threadtally.operators.graph import edges
from threadtally.operators.graph.communities import find_communities
from threadtally.operators.graph.components import connected_components
from threadtally.operators.graph.hops import compute_hops_from_hub
from threadtally.operators.graph.pagerank import pagerank
from threadtally.sources.archive import load_threads

_NODE_TO_USER_COLUMNS = {"node": "user_id", "degree": "n_partners"}


def thread_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post with the size, audience and duration of its thread."""
    return threads.summarize_threads(*load_threads(spark, data_dir))


def first_reply_delay_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute answered post counts and time to first reply per month, excluding self-replies."""
    return threads.compute_first_reply_delays(*load_threads(spark, data_dir))


def approx_reply_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the post-to-reply delay, per month and overall."""
    return sketches.estimate_reply_delay_quantiles(*load_threads(spark, data_dir))


def approx_audience_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct repliers per author."""
    return sketches.estimate_audience_per_author(*load_threads(spark, data_dir))


def reply_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return replier-to-author edges with counts, reciprocity and each author's top repliers."""
    return edges.reply_edges(*load_threads(spark, data_dir))


def reply_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score user influence by running PageRank on the reply graph."""
    graph = edges.build_reply_graph(*load_threads(spark, data_dir))
    return pagerank(graph).withColumnsRenamed(_NODE_TO_USER_COLUMNS)


def reply_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the reply graph."""
    graph = edges.build_reply_graph(*load_threads(spark, data_dir))
    return connected_components(graph).withColumnsRenamed(_NODE_TO_USER_COLUMNS)


def mutual_reply_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hop distances from the highest-degree user in the mutual reply graph."""
    graph = edges.build_mutual_reply_graph(*load_threads(spark, data_dir))
    return compute_hops_from_hub(graph).withColumnsRenamed(_NODE_TO_USER_COLUMNS)


def reply_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect user communities in the mutual reply graph."""
    graph = edges.build_mutual_reply_graph(*load_threads(spark, data_dir))
    return find_communities(graph).withColumnsRenamed(_NODE_TO_USER_COLUMNS)
