"""Churn prediction: estimate which recently active users will become inactive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtally.functions.numbers import sum_where
from threadtally.functions.times import report_month_number, month_start, utc_date
from threadtally.operators.models.regression import fit_probability
from threadtally.sources.scratch import materialize

TRAINING_PERIODS = 6


def predict_lapse(
    activity: DataFrame, cutoff: date, window_months: int = 3
) -> DataFrame:
    """Predict the probability of no activity in the ``window_months`` after the cutoff.

    Only actors active in the ``window_months`` before the cutoff are scored. ``cutoff`` is
    truncated to the start of its month, and activity from then on is excluded. The model is trained
    on snapshots at earlier cutoffs, whose labels are known.
    """
    cutoff_month = report_month_number(cutoff)
    origins = [
        cutoff_month - window_months * lag for lag in range(TRAINING_PERIODS + 1)
    ]
    age = F.col("origin") - 1 - F.col("month_no")
    in_last_year = age.between(0, 11)
    snapshots = materialize(
        activity.where(F.col("month_no") < cutoff_month)
        .groupBy("actor_id", "month_no")
        .agg(F.count("*").alias("count"), F.max("posted").alias("latest"))
        .repartition("actor_id")
        .withColumn("origin", F.explode(F.lit(origins)))
        .groupBy("actor_id", "origin")
        .agg(
            sum_where(age.between(0, window_months - 1), "count").alias("n_recent"),
            sum_where(in_last_year, "count").alias("n_last_year"),
            F.count_if(age.between(0, window_months - 1)).alias("recent_months"),
            F.count_if(in_last_year).alias("months_last_year"),
            F.max(age).alias("tenure"),
            F.max(F.when(age >= 0, F.col("latest"))).alias("last_posted"),
            (~F.bool_or(age.between(-window_months, -1))).alias("lapsed"),
        )
        .where(F.col("n_recent") > 0)
    )
    features = [
        F.log1p("n_recent"),
        F.log1p("n_last_year"),
        F.col("recent_months"),
        F.col("months_last_year"),
        F.log1p("tenure"),
        F.sqrt(F.date_diff(month_start(F.col("origin")), utc_date("last_posted"))),
    ]
    p_lapse = fit_probability(
        snapshots.where(F.col("origin") < cutoff_month), F.col("lapsed"), features
    )
    return snapshots.where(F.col("origin") == cutoff_month).select(
        "actor_id", "n_recent", "last_posted", p_lapse.alias("p_lapse")
    )
