"""Queries that replay an export through a stream and return its output table.

Rows arrive in batches (``waves``). The stream stops after each and restarts from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from threadtally.operators.listing import list_rows
from threadtally.schemas import (
    ARRIVAL_COLUMNS,
    ENTITIES,
    FEEDS,
    POST,
    REPLY,
    TIMELINE_FEED,
    Entity,
    Feed,
)
from threadtally.sources.archive import Archive, load_tables
from threadtally.sources.export import ExportReader
from threadtally.sources.landing import Landing
from threadtally.sources.replay import FeedReplayer
from threadtally.sources.scratch import scratch_path
from threadtally.streaming import activity, ingest, monitors, progress, threads

WAVES = 2


def ingest_stream(spark: SparkSession, data_dir: str, waves: int = 3) -> DataFrame:
    """Stream all responses into a new archive and return its rows."""
    archive_dir = scratch_path(spark, "archive")
    checkpoint_dir = scratch_path(spark, "checkpoint")
    replayer = FeedReplayer(ExportReader(spark, data_dir), FEEDS, waves)
    for _ in replayer.waves():
        ingest.ingest_stream(
            spark, replayer.landing, archive_dir, checkpoint_dir
        ).awaitTermination()
    return list_rows(load_tables(spark, archive_dir), *ARRIVAL_COLUMNS)


def stream_collection_progress(
    spark: SparkSession, data_dir: str, waves: int = 3
) -> DataFrame:
    """Return the final progress row after streaming all responses on top of the stored tables."""
    archive_dir = Archive.create(
        spark, scratch_path(spark, "archive"), base=data_dir
    ).root.path
    checkpoint_dir, progress_dir = (
        scratch_path(spark, n) for n in ("checkpoint", "progress")
    )
    replayer = FeedReplayer(ExportReader(spark, data_dir), FEEDS, waves)
    dirs = (replayer.landing, archive_dir, checkpoint_dir)
    for _ in replayer.waves():
        ingest.ingest_stream(spark, *dirs, progress_dir=progress_dir).awaitTermination()
    progress_df = progress.read_progress(spark, progress_dir)
    return progress_df.orderBy("batch_id", ascending=False).limit(1).drop("batch_id")


def stream_monthly_activity(
    spark: SparkSession, data_dir: str, waves: int = WAVES
) -> DataFrame:
    """Incrementally update monthly counts by current display name from the three write logs."""
    output_dir = _run_stream(
        spark, data_dir, ENTITIES, waves, activity.stream_monthly_activity
    )
    return activity.read_monthly_activity(spark, output_dir)


def stream_new_replies(
    spark: SparkSession, data_dir: str, waves: int = WAVES
) -> DataFrame:
    """Emit deduplicated replies from the write log that are not already in the archive."""
    start = partial(
        threads.stream_new_replies, stored=ExportReader(spark, data_dir).table(REPLY)
    )
    return threads.read_new_replies(
        spark, _run_stream(spark, data_dir, [REPLY], waves, start)
    )


def stream_thread_state(
    spark: SparkSession, data_dir: str, waves: int = WAVES
) -> DataFrame:
    """Track thread sizes from the post and reply logs, regardless of which arrives first."""
    output_dir = _run_stream(
        spark, data_dir, [POST, REPLY], waves, threads.stream_thread_state
    )
    return threads.read_thread_state(spark, output_dir)


def stream_reply_bursts(
    spark: SparkSession, data_dir: str, waves: int = WAVES
) -> DataFrame:
    """Detect activity bursts in each thread from replies that arrive out of order."""
    output_dir = _run_stream(
        spark, data_dir, [REPLY], waves, threads.stream_reply_bursts
    )
    return threads.read_reply_bursts(spark, output_dir)


def stream_account_cursors(
    spark: SparkSession, data_dir: str, waves: int = WAVES
) -> DataFrame:
    """Track each collected account's resume cursor and whether its pagination is complete."""
    output_dir = _run_stream(
        spark, data_dir, [TIMELINE_FEED], waves, monitors.stream_account_cursors
    )
    return monitors.read_account_cursors(spark, output_dir)


def stream_fetch_health(
    spark: SparkSession, data_dir: str, waves: int = WAVES
) -> DataFrame:
    """Count responses, failures and received records by feed and hour."""
    output_dir = _run_stream(
        spark, data_dir, FEEDS, waves, monitors.stream_fetch_health
    )
    return monitors.read_fetch_health(spark, output_dir)


def _run_stream(
    spark: SparkSession,
    data_dir: str,
    inputs: Sequence[Feed | Entity],
    waves: int,
    start: Callable[[Landing, str], StreamingQuery],
) -> str:
    """Run a stream once per replay batch and return its output directory."""
    output_dir = scratch_path(spark, "stream")
    replayer = FeedReplayer(ExportReader(spark, data_dir), inputs, waves)
    for _ in replayer.waves():
        start(Landing(spark, replayer.landing), output_dir).awaitTermination()
    return output_dir
