"""Approximate aggregates using mergeable sketches whose size doesn't grow with the user count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtally.functions.times import format_month_label, month_number, utc_date
from threadtally.operators.activity import format_month_labels
from threadtally.operators.threads import (
    get_replies_to_others,
    replies_with_parents,
    with_delay,
)

# HyperLogLog with 2**14 registers: at most 16 KB, with a standard error of 0.8%. Small sets are
# stored almost exactly in a few bytes per element.
HLL_PRECISION = 14
# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of the row count.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

ALL_TIME = "all"


def build_monthly_actor_sketches(activity: DataFrame) -> DataFrame:
    """Return each month's exact activity count and an HLL sketch of its distinct actors."""
    return format_month_labels(
        activity.groupBy("month_no").agg(
            F.count("*").alias("n_activities"),
            F.hll_sketch_agg("actor_id", HLL_PRECISION).alias("actors"),
        )
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate monthly, yearly and all-time active users from ``build_monthly_actor_sketches``."""
    periods = F.array("month", F.substring_index("month", "-", 1), F.lit(ALL_TIME))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("n_activities").alias("n_activities"),
            F.hll_sketch_estimate(F.hll_union_agg("actors")).alias("approx_actors"),
        )
    )


def estimate_reply_delay_quantiles(posts: DataFrame, replies: DataFrame) -> DataFrame:
    """Estimate quantiles of the post-to-reply delay in seconds, per reply month and overall."""
    quantiles = F.percentile_approx(
        "delay", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        with_delay(replies_with_parents(posts, replies))
        .withColumn("month_no", month_number("posted"))
        .rollup("month_no")
        .agg(F.count("*").alias("n_replies"), quantiles.alias("quantiles"))
        .select(
            F.coalesce(format_month_label(F.col("month_no")), F.lit(ALL_TIME)).alias(
                "period"
            ),
            "n_replies",
            *(
                F.col("quantiles")[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )


def find_heavy_hitters(activity: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find every actor with at least ``min_share`` of a year's activity.

    A frequent-items sketch with k counters has a count error below 4/k of all rows. It is sized for
    an error of ``min_share / 10``, and the threshold is lowered by that amount to prevent false
    negatives. A few actors just below ``min_share`` may also be returned.
    """
    error = min_share / 10
    threshold = min_share - error
    top_k = F.lit(round(2 / threshold))
    max_items_tracked = F.lit(round(4 / error))
    frequent_actors = F.call_function(
        "approx_top_k", F.col("actor_id"), top_k, max_items_tracked
    )
    return (
        activity.groupBy(F.year(utc_date("posted")).alias("year"))
        .agg(frequent_actors.alias("frequent"), F.count("*").alias("year_total"))
        .select(
            "year", F.inline("frequent").alias("actor_id", "approx_count"), "year_total"
        )
        .where(F.col("approx_count") >= F.col("year_total") * threshold)
    )


def estimate_audience_per_author(posts: DataFrame, replies: DataFrame) -> DataFrame:
    """Count the replies each author received from others and estimate the distinct repliers."""
    audience = F.hll_sketch_estimate(F.hll_sketch_agg("replier_id", HLL_PRECISION))
    return (
        get_replies_to_others(posts, replies)
        .groupBy("owner_id")
        .agg(F.count("*").alias("n_replies"), audience.alias("approx_audience"))
    )
