"""Jobs that ingest landed responses into an archive.

Each job takes ``keys``, which maps the default JSON keys to service-specific ones.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from threadtally.functions.times import cursor_text
from threadtally.operators.listing import classify_writes, with_change_type
from threadtally.operators.responses import (
    validate_responses,
    reject_records,
    get_valid_tables,
)
from threadtally.operators.timeline import (
    get_archive_status,
    backfill,
    get_resume_cursor,
)
from threadtally.schemas import (
    POST,
    REPLY,
    SOURCE_COLUMN,
    USER,
    DEFAULT_KEY_MAPPING,
    Entity,
    KeyMapping,
    Tables,
)
from threadtally.session import run_concurrently
from threadtally.sources.archive import Archive
from threadtally.sources.landing import Landing
from threadtally.sources.scratch import job_space, materialize
from threadtally.sources.tables import KeyedTable

logger = logging.getLogger(__name__)


@job_space()
def collect_archive(
    spark: SparkSession,
    landing_dir: str,
    archive_dir: str,
    keys: KeyMapping = DEFAULT_KEY_MAPPING,
) -> Row:
    """Upsert the latest valid record for each key, creating the archive if it does not exist.

    Returns the archive's status: row counts and the oldest and newest post times as UTC strings.
    """
    landing = Landing(spark, landing_dir)
    validated_df = stage_validated_records(landing, keys)
    archive = Archive.create(spark, archive_dir)
    store(
        archive,
        landing.source,
        get_valid_tables(validated_df),
        reject_records(validated_df),
    )
    utc_columns = {name: cursor_text(name) for name in ("oldest", "newest")}
    status = get_archive_status(archive.read()).withColumns(utc_columns).first()
    logger.info("archive %s holds %s", archive_dir, status.asDict())
    return status


@job_space()
def refresh_archive(
    spark: SparkSession,
    landing_dir: str,
    archive_dir: str,
    keys: KeyMapping = DEFAULT_KEY_MAPPING,
) -> Tables:
    """Merge all landed data into an existing archive: new posts, late replies, edits and renames.

    Returns the resulting tables, with each row's change type in ``change``.
    """
    archive = Archive(spark, archive_dir)
    landing = Landing(spark, landing_dir)
    existing_tables = archive.read()
    validated_df = stage_validated_records(landing, keys)
    written_tables = store(
        archive,
        landing.source,
        get_valid_tables(validated_df),
        reject_records(validated_df),
    )
    return with_change_type(
        archive.read(), classify_writes(existing_tables, written_tables)
    )


@job_space()
def resume_backfill(
    spark: SparkSession,
    landing_dir: str,
    archive_dir: str,
    keys: KeyMapping = DEFAULT_KEY_MAPPING,
) -> Tables:
    """Backfill an existing archive, working backwards from its oldest post.

    Returns the written rows, with ``was_stored`` indicating whether each key already existed.
    """
    archive = Archive(spark, archive_dir)
    landing = Landing(spark, landing_dir)
    existing_tables = archive.read()
    cursor = get_resume_cursor(existing_tables.posts)
    logger.info("resuming %s at %s", archive_dir, cursor or "the newest post")
    validated_df = stage_validated_records(landing, keys)
    backfill_tables = backfill(get_valid_tables(validated_df), cursor)
    return classify_writes(
        existing_tables,
        store(archive, landing.source, backfill_tables, reject_records(validated_df)),
    )


def stage_validated_records(
    landing: Landing, keys: KeyMapping = DEFAULT_KEY_MAPPING
) -> DataFrame:
    """Parse and validate all landed records once, and materialize them in shared scratch storage.

    Each entity is staged in a separate column, so each table's writer reads only its own data.
    """
    return materialize(validate_responses(landing.responses(), keys))


def store(
    archive: Archive,
    source: str,
    records: Tables,
    rejects: DataFrame | None = None,
    write: Callable[[KeyedTable, DataFrame], DataFrame] = KeyedTable.upsert,
) -> Tables:
    """Write the records and rejects of the named source, and return the written rows."""
    return write_records_and_rejects(
        archive, *assign_source_id(archive, source, records, rejects), write
    )


def assign_source_id(
    archive: Archive, source: str, records: Tables, rejects: DataFrame | None
) -> tuple[Tables, DataFrame | None]:
    """Tag records and rejects with the archive's ID for the named source."""
    source_id = F.lit(archive.source_number(source))
    tagged_records = Tables(
        *(df.withColumn(SOURCE_COLUMN, source_id) for df in records)
    )
    return tagged_records, (
        None if rejects is None else rejects.withColumn(SOURCE_COLUMN, source_id)
    )


def write_records_and_rejects(
    archive: Archive,
    records: Tables,
    rejects: DataFrame | None,
    write: Callable[[KeyedTable, DataFrame], DataFrame],
) -> Tables:
    """Write records and rejects tagged with a source ID, and return the results of ``write``.

    Posts are written last because the oldest stored post is the backfill cursor. An interrupted run
    therefore never advances the cursor past replies or users that it has not yet written.
    """

    def write_table(entity: Entity, df: DataFrame) -> DataFrame:
        return write(archive.table(entity), archive.admit(entity, df))

    steps = [
        lambda: write_table(USER, records.users),
        lambda: write_table(REPLY, records.replies),
    ]
    if rejects is not None:
        steps.append(lambda: archive.add_rejects(rejects))
    users_df, replies_df, *_ = run_concurrently(archive.spark, *steps)
    return Tables(users_df, write_table(POST, records.posts), replies_df)
