"""Audits of API responses: schema drift, completeness and requests that need a retry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtally.functions.bodies import NO_FIELDS_SCHEMA
from threadtally.functions.numbers import null_to_zero
from threadtally.functions.records import parse_integer
from threadtally.functions.times import cursor_text
from threadtally.operators.frames import union_all
from threadtally.operators.ordered import running_max, range_partition
from threadtally.operators.responses import (
    summarize_pages,
    raw_records,
    parse_bodies,
    scan_timeline,
    without_copies,
)
from threadtally.operators.skew import salted_join
from threadtally.operators.versions import get_latest_rows
from threadtally.schemas import ENTITIES, FEEDS, REPLY_FEED, TIMELINE_FEED, Responses
from threadtally.sources.scratch import materialize


def compute_field_drift(responses: Responses) -> DataFrame:
    """Return present/null/absent counts and ``seq`` range per record type and top-level field."""
    records = union_all(map(raw_records, map(without_copies, responses), FEEDS))
    field_stats = materialize(
        records.where(F.col("record").isNotNull())
        .select(
            "record_type",
            "seq",
            F.posexplode_outer("record").alias("place", "field", "value"),
        )
        .groupBy("record_type", "field")
        .agg(
            F.count("*").alias("n_present"),
            F.count_if(F.col("value").isNull()).alias("n_null"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            # Count each object once: its first row has position 0, or null if the object is empty.
            F.count_if(null_to_zero("place") == 0).alias("n_leading"),
        )
    )
    object_counts = field_stats.groupBy("record_type").agg(
        F.sum("n_leading").alias("n_objects")
    )
    declared_fields = [
        f"{entity.name}.{name}" for entity in ENTITIES for name in entity.fields
    ]
    return (
        field_stats.dropna(subset="field")
        .join(F.broadcast(object_counts), "record_type")
        .select(
            "record_type",
            "field",
            F.concat_ws(".", "record_type", "field")
            .isin(declared_fields)
            .alias("declared"),
            "n_present",
            "n_null",
            (F.col("n_objects") - F.col("n_present")).alias("n_absent"),
            "first_seq",
            "last_seq",
        )
    )


def find_posts_to_refetch(responses: Responses) -> DataFrame:
    """Return posts whose thread has not been fetched since they last appeared in a timeline.

    ``reason`` is ``never_asked``, ``failed`` (no valid responses) or ``stale`` (only older ones).
    """
    posts = (
        scan_timeline(responses.timeline)
        .groupBy("post_id")
        .agg(F.max("seq").alias("last_seq"))
    )
    requests = (
        parse_bodies(without_copies(responses.reply), REPLY_FEED, NO_FIELDS_SCHEMA)
        .groupBy("post_id")
        .agg(
            F.count("*").alias("n_requests"),
            F.max(F.when(F.col("body").isNotNull(), F.col("seq"))).alias(
                "answered_seq"
            ),
        )
    )
    reason = (
        F.when(F.col("n_requests").isNull(), "never_asked")
        .when(F.col("answered_seq").isNull(), "failed")
        .when(F.col("answered_seq") <= F.col("last_seq"), "stale")
    )
    return (
        posts.join(requests, "post_id", "left")
        .select(
            "post_id",
            "last_seq",
            null_to_zero("n_requests").alias("n_requests"),
            reason.alias("reason"),
        )
        .dropna(subset="reason")
    )


def find_failed_pages(timeline: DataFrame) -> DataFrame:
    """Return timeline pages, by account and cursor, whose latest response has an invalid body.

    ``answered_seq`` is the last successful attempt, or null if none succeeded.
    """
    is_valid = F.col("body").isNotNull()
    return (
        parse_bodies(
            _deduplicate_account_responses(timeline), TIMELINE_FEED, NO_FIELDS_SCHEMA
        )
        .groupBy("account_id", "page_offset")
        .agg(
            F.count("*").alias("n_requests"),
            F.max("seq").alias("last_seq"),
            F.max(F.when(is_valid, F.col("seq"))).alias("answered_seq"),
        )
        .where(~F.col("last_seq").eqNullSafe(F.col("answered_seq")))
    )


def vanished_replies(stored: DataFrame, thread_responses: DataFrame) -> DataFrame:
    """Return stored replies that are missing from their thread's latest valid response.

    Each response is a full snapshot of the thread, so these replies were deleted or moved, and
    upserts will never remove them. An invalid record still counts as present if its ID can be
    parsed. ``n_unreadable`` counts records without a parseable ID, any of which could be the
    missing reply.
    """
    reply_ids = F.transform(
        "body.records", lambda record: parse_integer(record.id, "bigint")
    )
    parsed = parse_bodies(
        without_copies(thread_responses), REPLY_FEED, "struct<id: string>"
    )
    valid = parsed.dropna(subset=["post_id", "body"])
    latest = materialize(
        get_latest_rows(
            valid.select("post_id", "seq", reply_ids.alias("ids")),
            ["post_id"],
            order=["seq"],
        )
    )
    n_unreadable = F.size("ids") - F.size(F.array_compact("ids"))
    fetches = latest.select(
        "post_id", "seq", n_unreadable.cast("bigint").alias("n_unreadable")
    )
    fetched_ids = latest.select("post_id", F.explode("ids").alias("id"))
    return (
        salted_join(
            stored.select("id", "post_id", "user_id"),
            fetches,
            "post_id",
            spread_by="id",
        )
        .join(fetched_ids, ["post_id", "id"], "left_anti")
        .select("id", "post_id", "user_id", "seq", "n_unreadable")
    )


def audit_pagination(timeline: DataFrame) -> DataFrame:
    """Check each valid page's cursor against the one expected from the account's earlier pages."""
    pages = summarize_pages(_deduplicate_account_responses(timeline)).dropna(
        subset="n_records"
    )
    # Range partitioning samples its input, so materialize to avoid parsing the bodies twice.
    pages = materialize(pages.withColumn("oldest", F.col("oldest.posted")))
    page_end = F.when(F.col("oldest").isNotNull(), F.struct("seq", "oldest"))
    status = (
        F.when(F.col("page_offset").isNull(), "start")
        .when(F.col("expected_offset").isNull(), "resumed")
        .when(F.col("page_offset") == F.col("expected_offset"), "linked")
        .otherwise("broken")
    )
    with_previous = range_partition(pages, "seq", by=["account_id"]).preceding(
        previous=running_max(page_end)
    )
    return with_previous.withColumn(
        "expected_offset", cursor_text("previous.oldest")
    ).select(
        "seq",
        "account_id",
        "n_posts",
        "oldest",
        "expected_offset",
        status.alias("status"),
    )


def _deduplicate_account_responses(timeline: DataFrame) -> DataFrame:
    """Drop responses with a null ``account_id`` and deduplicate the rest."""
    return without_copies(timeline.where(F.col("account_id").isNotNull()))
