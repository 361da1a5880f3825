"""Queries that upsert write logs into tables and extract their change history."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadtally.jobs import collect, erase, maintain
from threadtally.operators import activity, history
from threadtally.operators.listing import list_user_references
from threadtally.plans.defaults import ERASED_NAMES
from threadtally.schemas import (
    ARRIVAL_COLUMNS,
    ENTITIES,
    POST,
    REPLY,
    SOURCE_COLUMN,
    USER,
    Entity,
)
from threadtally.session import run_concurrently
from threadtally.sources.archive import Archive
from threadtally.sources.export import ExportReader
from threadtally.sources.scratch import scratch_path


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users table after upserting its write log."""
    return _upsert_write_log(spark, data_dir, USER)


def upsert_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts table after upserting its write log."""
    return _upsert_write_log(spark, data_dir, POST)


def upsert_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the replies table after upserting its write log."""
    return _upsert_write_log(spark, data_dir, REPLY)


def compact_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact an archive of the logs and count current and superseded rows by table and month."""
    archive = Archive.create(spark, scratch_path(spark, "archive"))
    logs = zip(ENTITIES, ExportReader(spark, data_dir).logs())
    run_concurrently(
        spark, *(partial(archive.table(entity).append, log) for entity, log in logs)
    )
    return maintain.compact_archive(spark, archive.root.path)


def erase_users(
    spark: SparkSession, data_dir: str, names: Sequence[str] = ERASED_NAMES
) -> DataFrame:
    """Erase users, upsert the write logs and return the archive's remaining user references.

    Users are erased if their display name is null or in ``names``. A log can reassign a stored row
    to an erased user, so a second erasure purges such rows from the files.
    """
    export = ExportReader(spark, data_dir)
    name = F.col("display_name")
    users_to_erase = export.table(USER).where(name.isNull() | name.isin(list(names)))
    archive = erase.erase_users(
        users_to_erase, data_dir, scratch_path(spark, "archive")
    )
    collect.store(archive, "logs", export.logs())
    purged = erase.erase_users(
        users_to_erase, archive.root.path, scratch_path(spark, "archive")
    )
    return list_user_references(purged.read())


def update_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly counts changed by inserts, updates and renames in the write logs."""
    export = ExportReader(spark, data_dir)
    counts_dir = scratch_path(spark, "counts")
    return maintain.update_counts(export.tables(), export.logs(), counts_dir, step=1)


def ingest_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored user, post and reply counts and the post time range after each page."""
    return history.ingest_progress(ExportReader(spark, data_dir).logs())


def bucket_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged version of a post or reply with its timestamp and UTC month."""
    export = ExportReader(spark, data_dir)
    versions = activity.union_activity(
        export.log(POST), export.log(REPLY), *ARRIVAL_COLUMNS
    )
    return activity.with_utc_month(
        versions.select("type", *ARRIVAL_COLUMNS, "id", "posted").distinct()
    )


def user_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's display name history, with validity ranges based on arrival order."""
    return history.build_name_history(ExportReader(spark, data_dir).log(USER))


def post_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post inserts and updates with their changed columns, excluding no-op writes."""
    export = ExportReader(spark, data_dir)
    return history.build_change_feed(export.table(POST), export.log(POST), POST)


def replies_with_name_at_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged reply with its author's current name and name as of its first arrival."""
    export = ExportReader(spark, data_dir)
    return history.get_names_at_arrival(export.log(USER), export.log(REPLY))


def _upsert_write_log(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    archive = Archive.create(spark, scratch_path(spark, "archive"), base=data_dir)
    archive.upsert(entity, ExportReader(spark, data_dir).log(entity), source="logs")
    return archive.table(entity).read().drop(SOURCE_COLUMN)
