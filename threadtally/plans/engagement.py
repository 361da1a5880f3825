"""Queries for user engagement: activity patterns, volume and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadtally.jobs.publish import publish_active_users
from threadtally.operators import engagement, sessions, sketches
from threadtally.operators.activity import dated_activity
from threadtally.sources.archive import load_tables, load_threads
from threadtally.sources.scratch import scratch_path


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up activity by year, month, language and qualifier, with a grand total."""
    return engagement.rollup_activity(
        _load_activity(spark, data_dir, "lang", "qualifier")
    )


def weekday_hour_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count activity by weekday and hour for a heat map."""
    return engagement.count_by_weekday_hour(_load_activity(spark, data_dir))


def activity_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each month's activity is among the most active users."""
    return engagement.compute_concentration(_load_activity(spark, data_dir))


def user_lifecycle_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and lapsed users per month."""
    return engagement.compute_user_lifecycle(_load_activity(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for user cohorts defined by first active month."""
    return engagement.cohort_retention(_load_activity(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, weekly and 30-day active users for each day."""
    return engagement.count_rolling_active_actors(_load_activity(spark, data_dir))


def user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize activity volume, timing and language in one row per stored user."""
    return engagement.user_summary(load_tables(spark, data_dir))


def activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's streaks of consecutive active months and the gaps between them."""
    return engagement.find_streaks(_load_activity(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's posts and replies into sessions."""
    return sessions.sessionize_activity(_load_activity(spark, data_dir))


def linked_hosts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count links by host and month."""
    return engagement.count_links_by_host_month(
        _load_activity(spark, data_dir, "content")
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly sketches and use them to estimate monthly, yearly and overall active users."""
    return publish_active_users(spark, data_dir, scratch_path(spark, "sketches"))


def approx_heavy_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: bots and users with about 1% or more of a year's activity."""
    return sketches.find_heavy_hitters(_load_activity(spark, data_dir))


def _load_activity(spark: SparkSession, data_dir: str, *extra: str) -> DataFrame:
    return dated_activity(*load_threads(spark, data_dir), *extra)
