"""Streaming queries over thread activity: new replies, thread sizes and reply bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadtally.operators.activity import union_activity
from threadtally.operators.frames import union_all
from threadtally.operators.lookup import lookup_by_key
from threadtally.operators.sessions import (
    SESSION_GAP_SECONDS,
    merge_intervals,
    aggregate_time_slots,
)
from threadtally.operators.skew import salted_join
from threadtally.operators.threads import aggregate_threads
from threadtally.operators.versions import get_latest_rows
from threadtally.schemas import ARRIVAL_COLUMNS, POST, REPLY
from threadtally.sources.landing import Landing
from threadtally.sources.tables import Table
from threadtally.streaming.batches import deduplicate_stream, start_foreach_batch
from threadtally.streaming.outputs import ChangelogTable, LiveTable, checkpoint_path

MIN_BURST_EVENTS = 3

_EMITTED_REPLIES_SCHEMA = (
    "id bigint, seq bigint, pos int, post_id bigint, user_id bigint"
)
_THREAD_EVENTS = ChangelogTable(
    "members",
    "type string, id bigint, actor_id bigint, posted timestamp, post_id bigint",
    key=["type", "id"],
    group_by="post_id",
)
_THREADS = LiveTable(
    "threads",
    "post_id bigint, has_post boolean, owner_id bigint, "
    "n_replies bigint, n_repliers bigint, last_reply_at timestamp",
    key=["post_id"],
    is_present="has_post IS NOT NULL",
)
_SESSIONS = LiveTable(
    "stretches",
    "post_id bigint, start timestamp, end timestamp, n_events bigint",
    key=["post_id", "start"],
    is_present="n_events > 0",
    sorted_by="post_id",
)


def stream_new_replies(
    landing: Landing, output_dir: str, stored: DataFrame
) -> StreamingQuery:
    """Append each reply not already in ``stored``, in the batch where it first appears."""

    def emit_new_replies(replies: DataFrame, batch_id: int) -> None:
        new_replies = replies.join(
            lookup_by_key(stored, replies, ["id"]), "id", "left_anti"
        )
        output_table = _get_emitted_replies_table(landing.spark, output_dir)
        output_table.append(new_replies, batch_id)
        output_table.tidy()

    versions = landing.log_stream(REPLY).select(
        "id", *ARRIVAL_COLUMNS, "post_id", "user_id"
    )
    return start_foreach_batch(
        deduplicate_stream(versions, ["id"]),
        checkpoint_path(output_dir),
        emit_new_replies,
    )


def read_new_replies(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return all replies emitted so far."""
    return _get_emitted_replies_table(spark, output_dir).read()


def stream_thread_state(landing: Landing, output_dir: str) -> StreamingQuery:
    """Maintain per-thread aggregates, whether the post or its replies arrive first.

    Each batch recomputes only the threads in which it inserts or retracts a row.
    """

    def update_threads(versions: DataFrame, batch_id: int) -> None:
        changes = _THREAD_EVENTS.book(versions, output_dir, batch_id)
        affected_threads = changes.select("post_id").dropna().distinct()
        entries = _THREAD_EVENTS.entries(changes, output_dir, before=batch_id + 1)
        current_events = (
            salted_join(
                entries, affected_threads, "post_id", spread_by="id", how="left_semi"
            )
            .groupBy(versions.columns)
            .agg(F.sum("weight").alias("weight"))
            .where(F.col("weight") > 0)
        )
        # A thread with no remaining rows is written as a tombstone with all-null aggregates.
        totals = affected_threads.join(
            aggregate_threads(current_events), "post_id", "left"
        )
        _THREADS.update(totals, output_dir, batch_id)

    events = union_activity(
        landing.log_stream(POST), landing.log_stream(REPLY), "post_id", *ARRIVAL_COLUMNS
    )
    return start_foreach_batch(events, checkpoint_path(output_dir), update_threads)


def read_thread_state(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the state of each thread that has a post or a reply as of the latest batch."""
    return _THREADS.read(spark, output_dir)


def stream_reply_bursts(
    landing: Landing, output_dir: str, max_pause: int = SESSION_GAP_SECONDS
) -> StreamingQuery:
    """Sessionize each thread's replies, allowing gaps of up to ``max_pause`` seconds.

    Each batch merges its new events into the stored sessions of their threads, so a late event can
    extend a session or merge two. Do not change ``max_pause`` for an existing output directory.
    """

    def update_sessions(events: DataFrame, batch_id: int) -> None:
        time_slots = aggregate_time_slots(
            events, "post_id", max_pause, F.count("*").alias("n_events")
        )
        stored_sessions = _SESSIONS.touched_by(
            events, output_dir, before=batch_id, on=["post_id"]
        )
        merged_sessions = merge_intervals(
            union_all([stored_sessions, time_slots]), "post_id", max_pause
        )
        # A session that now starts earlier gets a new key, so its old key needs a tombstone.
        tombstones = stored_sessions.withColumn("n_events", F.lit(0))
        updates = get_latest_rows(
            union_all([merged_sessions, tombstones]), _SESSIONS.key, order=["n_events"]
        )
        _SESSIONS.update(updates, output_dir, batch_id)

    events = landing.log_stream(REPLY).select("id", "post_id", "posted").dropna()
    return start_foreach_batch(
        deduplicate_stream(events, events.columns),
        checkpoint_path(output_dir),
        update_sessions,
    )


def read_reply_bursts(
    spark: SparkSession, output_dir: str, min_events: int = MIN_BURST_EVENTS
) -> DataFrame:
    """Return sessions with at least ``min_events`` events, including sessions still open."""
    bursts = _SESSIONS.read(spark, output_dir).where(F.col("n_events") >= min_events)
    return bursts.withColumnsRenamed({"start": "burst_start", "end": "burst_end"})


def _get_emitted_replies_table(spark: SparkSession, output_dir: str) -> Table:
    return Table(spark, f"{output_dir}/replies", _EMITTED_REPLIES_SCHEMA)
