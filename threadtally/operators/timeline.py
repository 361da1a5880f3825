"""Keyset pagination and backfill over the timeline, newest first.

A position in the timeline is ``(posted, post_id)``. A timestamp alone would skip posts that share
the same second across a page boundary.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadtally.functions.numbers import integer_divide
from threadtally.functions.times import EPOCH, cursor_text, timestamp_literal
from threadtally.operators.frames import semi_join, union_all
from threadtally.operators.ordered import range_partition
from threadtally.operators.skew import salted_join
from threadtally.operators.versions import get_latest_rows
from threadtally.schemas import ENTITIES, Tables
from threadtally.sources.scratch import materialize

# The number of posts that the API serves per timeline request.
PAGE_SIZE = 100


class Cursor(NamedTuple):
    """A position in the timeline. Without an id, all posts at that timestamp are skipped."""

    posted: datetime
    post_id: int | None = None


def count_table_rows(tables: Tables) -> DataFrame:
    """Return the row count of each table."""
    return union_all(
        df.agg(F.lit(entity.table).alias("table_name"), F.count("*").alias("n_rows"))
        for entity, df in zip(ENTITIES, tables)
    )


def get_post_time_range(posts: DataFrame) -> DataFrame:
    """Return one row with the oldest and newest post timestamps and the oldest post's cursor."""
    position = F.when(F.col("posted").isNotNull(), F.struct("posted", "post_id"))
    return posts.agg(
        F.min("posted").alias("oldest"),
        F.max("posted").alias("newest"),
        F.min(position).post_id.alias("before_id"),
    ).withColumn("cursor_text", cursor_text("oldest"))


def get_archive_status(tables: Tables) -> DataFrame:
    """Return one row with each table's row count and the ``get_post_time_range`` columns."""
    row_counts = (
        df.agg(F.count("*")).scalar().alias(f"n_{entity.table}")
        for entity, df in zip(ENTITIES, tables)
    )
    return get_post_time_range(tables.posts).select(*row_counts, "*")


def format_cursor_labels(posts: DataFrame) -> DataFrame:
    """Return the cursor text a fetcher would use to resume from each post."""
    return posts.select("post_id", "posted", cursor_text("posted").alias("cursor_text"))


def get_resume_cursor(posts: DataFrame) -> Cursor | None:
    """Return the cursor of the oldest post, or None if no post has a timestamp."""
    micros, post_id = (
        get_post_time_range(posts).select(F.unix_micros("oldest"), "before_id").first()
    )
    return (
        None
        if micros is None
        else Cursor(EPOCH + timedelta(microseconds=micros), post_id)
    )


def get_posts_before(posts: DataFrame, cursor: Cursor | None) -> DataFrame:
    """Return posts strictly before the cursor, or all posts with a timestamp if it is None."""
    if cursor is None:
        return posts.where(F.col("posted").isNotNull())
    cursor_time = timestamp_literal(cursor.posted)
    is_before_cursor = F.col("posted") < cursor_time
    if cursor.post_id is not None:
        is_before_cursor |= (F.col("posted") == cursor_time) & (
            F.col("post_id") < cursor.post_id
        )
    return posts.where(is_before_cursor)


def timeline_page(
    posts: DataFrame, cursor: Cursor | None = None, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the newest ``page_size`` posts before the cursor, newest first, numbered by ``place``.

    The page's oldest timestamp is computed from the ``posted`` column alone. Full rows are then
    read only from the parts of the files that overlap the page's time range.
    """
    newest_first = [F.desc("posted"), F.desc("post_id")]
    older_posts = get_posts_before(posts, cursor)
    timestamps = older_posts.select("posted").orderBy(F.desc("posted")).limit(page_size)
    candidates = older_posts.where(
        F.col("posted") >= timestamps.agg(F.min("posted")).scalar()
    )
    page = candidates.orderBy(*newest_first).limit(page_size)
    return page.select(
        F.row_number().over(Window.orderBy(*newest_first)).alias("place"), "*"
    )


def compute_page_cursors(posts: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Paginate the whole timeline, returning one row per page with its next-page cursor.

    ``n_tied_after`` counts the posts on later pages that a timestamp-only cursor would skip.
    """
    positions = get_posts_before(posts, None).select("posted", "post_id")
    numbered_posts = range_partition(
        positions, F.desc("posted"), F.desc("post_id")
    ).numbered("place")
    pages = numbered_posts.groupBy(
        (integer_divide(F.col("place") - 1, page_size) + 1).alias("page_no")
    ).agg(
        F.count("*").alias("n_posts"),
        F.max(F.struct("posted", "place")).alias("head"),
        F.max(F.struct("place", "posted", "post_id")).alias("tail"),
    )
    pages = materialize(pages.withColumn("edge", F.unix_micros("tail.posted")))
    # Posts tied across a page boundary have the newest timestamp on each later page they appear on.
    tie_ends = pages.groupBy(F.unix_micros("head.posted").alias("edge")).agg(
        F.max("head.place").alias("tie_end")
    )
    return salted_join(pages, tie_ends, "edge", spread_by="page_no", how="left").select(
        "page_no",
        "n_posts",
        F.col("head.posted").alias("newest"),
        F.col("tail.posted").alias("oldest"),
        F.col("tail.post_id").alias("before_id"),
        cursor_text("tail.posted").alias("cursor_text"),
        F.greatest(F.col("tie_end") - F.col("tail.place"), F.lit(0)).alias(
            "n_tied_after"
        ),
    )


def get_replies_for_posts(replies: DataFrame, posts: DataFrame) -> DataFrame:
    """Return the replies to any of the given posts."""
    post_ids = posts.select("post_id")
    matched = salted_join(replies, post_ids, "post_id", spread_by="id", how="left_semi")
    return matched.select(*replies.columns)


def backfill(records: Tables, cursor: Cursor | None) -> Tables:
    """Select the records for a backfill resuming at ``cursor``, deduplicated by key.

    The result holds the posts whose latest record is before the cursor, their replies, and the
    profiles from every page that contained one of those posts.
    """
    posts = materialize(
        get_posts_before(get_latest_rows(records.posts, ["post_id"]), cursor)
    )
    post_ids = posts.select("post_id")
    post_records = salted_join(
        records.posts, post_ids, "post_id", spread_by="seq", how="left_semi"
    )
    users = semi_join(records.users, post_records, ["seq"])
    replies = get_replies_for_posts(records.replies, posts)
    return Tables(
        get_latest_rows(users, ["id"]), posts, get_latest_rows(replies, ["id"])
    )
