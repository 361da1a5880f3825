"""Queries that train a model on the archive and return its predictions."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from threadtally.operators.activity import dated_activity, monthly_counts
from threadtally.operators.models import answers, forecast, lapse, recommend, rhythms
from threadtally.plans.defaults import (
    ANSWER_CUTOFF,
    FORECAST_START,
    RECOMMENDATION_CUTOFF,
)
from threadtally.sources.archive import load_tables, load_threads


def forecast_monthly_activity(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_START
) -> DataFrame:
    """Forecast each report series three months ahead."""
    return forecast.forecast_activity(
        monthly_counts(load_tables(spark, data_dir)), cutoff
    )


def predict_user_lapse(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_START
) -> DataFrame:
    """Score recently active users by their likelihood of being inactive for three months."""
    return lapse.predict_lapse(dated_activity(*load_threads(spark, data_dir)), cutoff)


def predict_post_reply(
    spark: SparkSession, data_dir: str, cutoff: datetime = ANSWER_CUTOFF
) -> DataFrame:
    """Score new posts by the likelihood of a reply from another user within a day."""
    return answers.predict_answers(*load_threads(spark, data_dir), cutoff)


def cluster_daily_rhythms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group regular users into four clusters by hourly activity profile."""
    return rhythms.cluster_hourly_profiles(
        dated_activity(*load_threads(spark, data_dir))
    )


def recommend_authors(
    spark: SparkSession, data_dir: str, cutoff: datetime = RECOMMENDATION_CUTOFF
) -> DataFrame:
    """Recommend up to ten authors that each user is likely to reply to for the first time."""
    return recommend.recommend_authors(*load_threads(spark, data_dir), cutoff)
