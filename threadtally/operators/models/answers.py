"""Predict whether a new post will get a reply from another user within a time limit.

Categorical features (owner, qualifier and so on) are target-encoded with the answer rate of earlier
posts that share the value. Each rate is computed as of the post's month to avoid target leakage.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadtally.functions.numbers import null_to_zero, sum_where
from threadtally.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    timestamp_literal,
    month_number,
)
from threadtally.operators.models.regression import fit_probability
from threadtally.operators.skew import salted_join
from threadtally.operators.threads import with_first_answer
from threadtally.sources.scratch import materialize

CATEGORICAL_FEATURES = ("owner_id", "qualifier", "no_comments", "lang")
# Additive smoothing: a pseudocount per outcome that stabilizes the rates of rare values.
PRIOR_POSTS = 2
_AFTER_ALL_MONTHS = 2**31 - 1


def predict_answers(
    posts: DataFrame,
    replies: DataFrame,
    cutoff: datetime,
    window_seconds: int = SECONDS_PER_DAY,
) -> DataFrame:
    """Return ``(post_id, answered, p_answered)`` for posts at or after ``cutoff``.

    Training uses only posts whose answer window of ``window_seconds`` closed before the cutoff,
    so later replies cannot leak into a prediction.
    """
    is_new = F.col("posted") >= timestamp_literal(cutoff)
    is_label_known = F.col("posted") < timestamp_literal(
        cutoff - timedelta(seconds=window_seconds)
    )
    in_window = (
        F.unix_micros("answered_at") - F.unix_micros("posted")
        <= window_seconds * MICROS_PER_SECOND
    )
    feature_hashes = F.array(
        *(F.xxhash64(F.lit(name), name) for name in CATEGORICAL_FEATURES)
    )
    post_features = materialize(
        with_first_answer(posts, replies)
        .where(is_new | is_label_known)
        .select(
            "post_id",
            F.coalesce(in_window, F.lit(False)).alias("answered"),
            F.when(is_new, _AFTER_ALL_MONTHS)
            .otherwise(month_number("posted"))
            .alias("period"),
            F.posexplode(feature_hashes).alias("trait_no", "trait"),
        )
        .withColumn("trait_period", F.xxhash64("trait", "period"))
    )
    encodings = _compute_historical_log_odds(post_features)
    encoded_columns = (
        sum_where(F.col("trait_no") == index, "log_odds").alias(name)
        for index, name in enumerate(CATEGORICAL_FEATURES)
    )
    examples = materialize(
        salted_join(post_features, encodings, "trait_period", spread_by="post_id")
        .groupBy("post_id", "answered", "period")
        .agg(*encoded_columns)
    )
    is_scoring_row = F.col("period") == _AFTER_ALL_MONTHS
    features = [F.col(name) for name in CATEGORICAL_FEATURES]
    p_answered = fit_probability(
        examples.where(~is_scoring_row), F.col("answered"), features
    )
    return examples.where(is_scoring_row).select(
        "post_id", "answered", p_answered.alias("p_answered")
    )


def _compute_historical_log_odds(post_features: DataFrame) -> DataFrame:
    """Compute smoothed log odds of an answer per feature value and period, from earlier periods."""
    feature_window = Window.partitionBy("trait").orderBy("period")
    preceding = feature_window.rowsBetween(Window.unboundedPreceding, -1)
    hits, misses = (
        null_to_zero(F.sum(name).over(preceding)) + PRIOR_POSTS
        for name in ("hits", "misses")
    )
    return (
        post_features.groupBy("trait", "period", "trait_period")
        .agg(
            F.count_if("answered").alias("hits"),
            F.count_if(~F.col("answered")).alias("misses"),
        )
        .select("trait_period", F.log(hits / misses).alias("log_odds"))
    )
