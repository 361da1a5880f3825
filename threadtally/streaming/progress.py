"""Track an archive's row counts and post time range after each streaming batch."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadtally.functions.times import cursor_text
from threadtally.operators.frames import single_row_df, union_all
from threadtally.operators.lookup import lookup_by_key
from threadtally.schemas import ARRIVAL_COLUMNS, ENTITIES, SOURCE_COLUMN, Tables
from threadtally.session import run_concurrently
from threadtally.sources.archive import Archive
from threadtally.sources.tables import Table

logger = logging.getLogger(__name__)

BEFORE_FIRST_BATCH = -1

_SCHEMA = (
    "batch_id bigint, n_users bigint, n_posts bigint, n_replies bigint, "
    "oldest timestamp, newest timestamp, table_versions array<bigint>"
)
_TIME_COLUMNS = ("oldest", "newest")


class _ProgressMetrics(NamedTuple):
    """Row counts and the min/max post timestamps in epoch microseconds."""

    n_users: int
    n_posts: int
    n_replies: int
    oldest: int | None
    newest: int | None


class ProgressTable:
    """A table with one row of metrics per batch, queryable while the stream is running.

    Metrics are computed incrementally from the previous row and the keys written by the batch.
    A full recount runs only when the previous row is stale: after a failed batch, when another
    job has written to the archive, or when the batch erases a key. Otherwise, post timestamps
    are rescanned only if an update may have narrowed their range.
    """

    def __init__(self, archive: Archive, progress_dir: str):
        self.archive = archive
        self.table = Table(archive.spark, progress_dir, _SCHEMA)
        if not self.table.commits():
            self._record(BEFORE_FIRST_BATCH, _count(archive.read()))

    def follow(self, batch_id: int, write_batch: Callable[[], Tables]) -> None:
        """Call ``write_batch``, which returns the written rows, and record the updated metrics."""
        history_df = (
            self.table.read()
            .where(F.col("batch_id") < batch_id)
            .orderBy(F.desc("batch_id"))
        )
        _, *metrics, versions = history_df.withColumns(
            {c: F.unix_micros(c) for c in _TIME_COLUMNS}
        ).first()
        before = Tables(
            *(self.archive.table(entity).all_versions() for entity in ENTITIES)
        )
        versions_match = versions == self._versions()
        previous_erasure_version = self.archive.erasures.version()
        written = write_batch()
        after = self.archive.read()
        if (
            versions_match
            and previous_erasure_version == self.archive.erasures.version()
        ):
            self._record(
                batch_id,
                _update_metrics(_ProgressMetrics(*metrics), before, written, after),
            )
        else:
            self._record(batch_id, _count(after))

    def _versions(self) -> list[int]:
        return [self.archive.table(entity).version() for entity in ENTITIES]

    def _record(self, batch_id: int, metrics: _ProgressMetrics) -> None:
        values = {"batch_id": batch_id, **metrics._asdict()}
        metrics_df = (
            single_row_df(self.archive.spark)
            .withColumns(
                {name: F.lit(value).cast("bigint") for name, value in values.items()}
            )
            .withColumns({name: F.timestamp_micros(name) for name in _TIME_COLUMNS})
            .withColumn("table_versions", F.lit(self._versions()))
        )
        appended_df = self.table.append(
            metrics_df, batch_id - BEFORE_FIRST_BATCH
        ).select(*values)
        self.table.tidy()
        if logger.isEnabledFor(logging.INFO):
            log_row = appended_df.withColumns(
                {name: cursor_text(name) for name in _TIME_COLUMNS}
            ).first()
            logger.info("archive %s holds %s", self.archive.root.path, log_row.asDict())


def read_progress(spark: SparkSession, progress_dir: str) -> DataFrame:
    """Return ``(batch_id, n_users, n_posts, n_replies, oldest, newest)``; batch -1 is the initial state."""
    return Table(spark, progress_dir, _SCHEMA).read().drop("table_versions")


def _count(tables: Tables) -> _ProgressMetrics:
    n_posts, *time_range = _get_count_and_time_range(tables.posts)
    return _ProgressMetrics(
        tables.users.count(), n_posts, tables.replies.count(), *time_range
    )


def _update_metrics(
    metrics: _ProgressMetrics, before: Tables, written: Tables, after: Tables
) -> _ProgressMetrics:
    """Return the metrics after a batch. ``before`` holds all prior row versions, which need no merging."""

    def count_new_rows(stored_df: DataFrame, written_df: DataFrame) -> int:
        return written_df.join(
            lookup_by_key(stored_df, written_df, ["id"]), "id", "left_anti"
        ).count()

    bounds = [metrics.oldest, metrics.newest]
    (
        n_new_users,
        n_new_replies,
        (post_count_delta, affected_bounds, batch_time_range),
    ) = run_concurrently(
        after.posts.sparkSession,
        partial(count_new_rows, before.users, written.users),
        partial(count_new_rows, before.replies, written.replies),
        partial(_compute_post_changes, before.posts, written.posts, bounds),
    )
    earliest, latest = batch_time_range
    if any(
        earliest is None or not earliest <= bound <= latest for bound in affected_bounds
    ):
        _, *bounds = _get_count_and_time_range(after.posts)
    timestamps = [ts for ts in (*bounds, *batch_time_range) if ts is not None]
    return _ProgressMetrics(
        metrics.n_users + n_new_users,
        metrics.n_posts + post_count_delta,
        metrics.n_replies + n_new_replies,
        min(timestamps, default=None),
        max(timestamps, default=None),
    )


def _compute_post_changes(
    stored: DataFrame, written: DataFrame, ends: list
) -> tuple[int, list, list]:
    """Return the row count delta, affected bounds and time range of the written posts.

    ``ends`` holds the archive's previous min/max post timestamps. A bound is affected if it
    matches the timestamp of any stored version of a written post. If a written version is older
    than a stored version, the stored timestamp is retained.
    """
    posted_micros = F.unix_micros("posted")
    in_base = F.col("in_base")
    existing_df = lookup_by_key(stored, written, ["post_id"]).withColumns(
        {
            "was_written": ~in_base,
            "end": F.when(posted_micros.isin(ends), posted_micros),
        }
    )
    versions_df = union_all([existing_df, written.withColumn("in_base", F.lit(False))])
    post_stats_df = versions_df.groupBy("post_id").agg(
        F.when(F.bool_or("was_written"), 1)
        .otherwise(F.count_if(in_base))
        .alias("n_before"),
        F.min("end").alias("first_end"),
        F.max("end").alias("last_end"),
        F.max_by(
            posted_micros, F.struct(~in_base, SOURCE_COLUMN, *ARRIVAL_COLUMNS)
        ).alias("time"),
    )
    n_after, n_before, min_bound, max_bound, *time_range = post_stats_df.agg(
        F.count("*"),
        F.sum("n_before"),
        F.min("first_end"),
        F.max("last_end"),
        F.min("time"),
        F.max("time"),
    ).first()
    affected_bounds = [bound for bound in (min_bound, max_bound) if bound is not None]
    return n_after - (n_before or 0), affected_bounds, time_range


def _get_count_and_time_range(posts: DataFrame) -> tuple[int, int | None, int | None]:
    posted_micros = F.unix_micros("posted")
    return posts.agg(F.count("*"), F.min(posted_micros), F.max(posted_micros)).first()
