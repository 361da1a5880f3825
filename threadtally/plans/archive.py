"""Queries for archive statistics, pagination and data quality checks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from threadtally.jobs import publish
from threadtally.jobs.maintain import sample_archive
from threadtally.operators import archive_audits, timeline
from threadtally.operators.threads import list_threads
from threadtally.operators.timeline import PAGE_SIZE, Cursor
from threadtally.plans.defaults import PAGE_CURSOR, REPORT_DATE
from threadtally.schemas import POST, REPLY
from threadtally.sources.archive import load_table, load_tables
from threadtally.sources.scratch import scratch_path


def archive_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's size, time range and resume cursor."""
    return timeline.get_archive_status(load_tables(spark, data_dir))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each stored table."""
    return timeline.count_table_rows(load_tables(spark, data_dir))


def post_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min and max post timestamps and the resume cursor, reading only the posts."""
    return timeline.get_post_time_range(load_table(spark, data_dir, POST))


def cursor_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cursor string for resuming a fetch at each post."""
    return timeline.format_cursor_labels(load_table(spark, data_dir, POST))


def posts_before(
    spark: SparkSession, data_dir: str, cursor: Cursor | None = PAGE_CURSOR
) -> DataFrame:
    """Return all posts older than ``cursor``."""
    return timeline.get_posts_before(load_table(spark, data_dir, POST), cursor)


def timeline_page(
    spark: SparkSession,
    data_dir: str,
    cursor: Cursor | None = PAGE_CURSOR,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return a page of the newest posts before ``cursor``, or the first page if it is None."""
    return timeline.timeline_page(load_table(spark, data_dir, POST), cursor, page_size)


def timeline_page_cursors(
    spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """List every timeline page with its resume cursor."""
    return timeline.compute_page_cursors(load_table(spark, data_dir, POST), page_size)


def replies_for_posts(
    spark: SparkSession, data_dir: str, cursor: Cursor | None = PAGE_CURSOR
) -> DataFrame:
    """Return the replies to all posts older than ``cursor``."""
    posts = posts_before(spark, data_dir, cursor)
    return timeline.get_replies_for_posts(load_table(spark, data_dir, REPLY), posts)


def report_reconciliation(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Reconcile all posts and replies against the report, with reasons for dropped rows."""
    return archive_audits.reconcile_report(load_tables(spark, data_dir), as_of)


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find profiles and posts that are referenced but missing."""
    return archive_audits.find_dangling_references(load_tables(spark, data_dir))


def shared_display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users that the report groups under one display name, with each user's contribution."""
    return archive_audits.find_shared_names(load_tables(spark, data_dir))


def sample_threads(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Write a deterministic sample of complete threads and return its posts."""
    return list_threads(
        sample_archive(spark, data_dir, scratch_path(spark, "sample"), fraction)
    )


def export_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every thread as JSON in chunks of 100 replies and read the output back."""
    return publish.export_threads(
        spark, data_dir, scratch_path(spark, "threads")
    ).selectExpr(
        "post_id",
        "part",
        "post IS NOT NULL AS has_post",
        "post.owner_name",
        "post.content",
        "replies.id AS reply_ids",
        "replies.user_name AS reply_names",
        "replies.content AS reply_contents",
    )
