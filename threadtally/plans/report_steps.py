"""Intermediate report results, for tracing a metric to its source or building other reports."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from threadtally.operators import activity, matrix, report
from threadtally.operators.activity import (
    format_month_labels,
    monthly_counts,
    compute_partial_counts,
)
from threadtally.plans.defaults import MATRIX_NAMES, REPORT_DATE
from threadtally.schemas import POST, REPLY, USER
from threadtally.sources.archive import load_table, load_tables, load_threads


def tag_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union posts and replies, attributing each to its author, including unknown users."""
    return activity.union_activity(*load_threads(spark, data_dir))


def posts_with_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full post rows for stored users, joined with the owner's current name."""
    posts, users = (load_table(spark, data_dir, entity) for entity in (POST, USER))
    return activity.with_authors(posts, POST, users)


def replies_with_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full reply rows for stored users, joined with the author's current name."""
    replies, users = (load_table(spark, data_dir, entity) for entity in (REPLY, USER))
    return activity.with_authors(replies, REPLY, users)


def monthly_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts by month and display name without scanning the replies."""
    tables = load_tables(spark, data_dir)
    return format_month_labels(activity.count_monthly_posts(tables.posts, tables.users))


def monthly_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count replies by month and display name without scanning the posts."""
    tables = load_tables(spark, data_dir)
    return format_month_labels(
        activity.count_monthly_replies(tables.replies, tables.users)
    )


def clip_months(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the non-zero monthly counts up to the report date."""
    return format_month_labels(
        report.clip_months(monthly_counts(load_tables(spark, data_dir)), as_of)
    )


def month_spine(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Build the month spine from the first counted month to the report date."""
    return report.month_spine(
        compute_partial_counts(load_tables(spark, data_dir), "month_no"), as_of
    )


def fill_months(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Gap-fill each name's series over the month spine, without stacking or writing it."""
    return report.fill_months(monthly_counts(load_tables(spark, data_dir)), as_of)


def pivot_activity(
    spark: SparkSession, data_dir: str, names: Iterable[str] = MATRIX_NAMES
) -> DataFrame:
    """Pivot ``names`` into columns for each active month, with no date cutoff or gap filling."""
    counts = compute_partial_counts(load_tables(spark, data_dir), "month_no")
    return format_month_labels(matrix.pivot_activity(counts, names))


def series_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the report's series to help decide whether a wide table is feasible."""
    return report.count_series(compute_partial_counts(load_tables(spark, data_dir)))
