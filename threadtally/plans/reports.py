"""Queries for the monthly report by display name: joins, aggregates and trends."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from threadtally.jobs.publish import publish_matrix, publish_report
from threadtally.operators import activity, matrix, report, trends
from threadtally.plans.defaults import (
    MATRIX_NAMES,
    READER_TIME_ZONE,
    REPORT_DATE,
    YEAR_END_REPORT_DATE,
)
from threadtally.sources.archive import Archive, load_tables
from threadtally.sources.scratch import scratch_path


def monthly_activity_report(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Write and return activity by month and name, gap-filled and stacked for charting."""
    return publish_report(spark, data_dir, scratch_path(spark, "report"), as_of)


def activity_matrix(
    spark: SparkSession,
    data_dir: str,
    names: Iterable[str] = MATRIX_NAMES,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Write and return the report as a wide table for the given names."""
    return publish_matrix(spark, data_dir, scratch_path(spark, "matrix"), names, as_of)


def activity_matrix_blocks(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Build the full matrix with up to 1,000 names per row, to support any number of names."""
    return matrix.build_matrix_blocks(_load_monthly_counts(spark, data_dir), as_of)


def activity_with_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union posts and replies, adding the author's current name and the month to each row."""
    return activity.activity_with_authors(load_tables(spark, data_dir))


def activity_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts and replies separately by month and name, using the tables' SQL views."""
    return activity.format_month_labels(
        activity.count_activity_by_type(Archive(spark, data_dir).create_views())
    )


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts plus replies by month and name, with each name's share of the monthly total."""
    return activity.format_month_labels(
        activity.with_month_share(_load_monthly_counts(spark, data_dir))
    )


def monthly_totals(
    spark: SparkSession, data_dir: str, as_of: date = YEAR_END_REPORT_DATE
) -> DataFrame:
    """Return total activity for every month in the report's month spine."""
    return report.monthly_totals(
        _load_partial_counts(spark, data_dir, "month_no", "type"), as_of
    )


def series_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active name's column and stack position for the chart legend."""
    return report.rank_series(_load_partial_counts(spark, data_dir))


def top_series_with_others(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return series for the 19 most active names, plus one that aggregates all others."""
    return report.get_top_series(
        _load_partial_counts(spark, data_dir, "month_no"), as_of
    )


def local_month_activity(
    spark: SparkSession, data_dir: str, zone: str = READER_TIME_ZONE
) -> DataFrame:
    """Return monthly counts in the given time zone alongside the UTC counts."""
    return activity.count_by_local_month(load_tables(spark, data_dir), zone)


def monthly_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most active names per month, with their rank in the previous month."""
    return trends.monthly_leaders(_load_monthly_counts(spark, data_dir))


def activity_trend(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute each name's monthly change, prior-year count, 12-month mean and running total."""
    return trends.activity_trend(_load_monthly_counts(spark, data_dir), as_of)


def activity_spikes(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Detect months in which a name's activity spikes relative to its own preceding year."""
    return trends.detect_activity_spikes(_load_monthly_counts(spark, data_dir), as_of)


def _load_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.monthly_counts(load_tables(spark, data_dir))


def _load_partial_counts(spark: SparkSession, data_dir: str, *by: str) -> DataFrame:
    return activity.compute_partial_counts(load_tables(spark, data_dir), *by)
