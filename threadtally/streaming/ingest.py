"""Streaming ingestion of responses from the landing directory into an archive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from threadtally.jobs.collect import store
from threadtally.operators.responses import (
    validate_responses,
    reject_records,
    get_valid_tables,
)
from threadtally.operators.versions import get_latest_rows
from threadtally.schemas import FEEDS, DEFAULT_KEY_MAPPING, KeyMapping, Responses
from threadtally.sources.archive import Archive
from threadtally.sources.landing import FILES_PER_BATCH, Landing
from threadtally.sources.tables import KeyedTable
from threadtally.streaming.batches import start_foreach_batch
from threadtally.streaming.progress import ProgressTable


def ingest_stream(
    spark: SparkSession,
    landing_dir: str,
    archive_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    keys: KeyMapping = DEFAULT_KEY_MAPPING,
    progress_dir: str | None = None,
) -> StreamingQuery:
    """Upsert each micro-batch of responses into the archive, creating the archive if needed.

    The current version of a key is determined by arrival order, not write order, so batches are
    appended without reading existing rows and replaying a batch is idempotent. If ``progress_dir``
    is set, archive metrics are logged and appended to a table there after each batch. That
    directory must not be shared with another checkpoint.
    """
    landing = Landing(spark, landing_dir, files_per_batch)
    archive = Archive.create(spark, archive_dir)
    progress = ProgressTable(archive, progress_dir) if progress_dir else None

    def ingest_batch(validated_df: DataFrame, batch_id: int) -> None:
        records = get_valid_tables(validated_df)
        rejects = reject_records(validated_df)
        write_batch = partial(
            store, archive, landing.source, records, rejects, _append_latest
        )
        if progress:
            progress.follow(batch_id, write_batch)
        else:
            write_batch()
        for table in archive.all_tables():
            table.tidy()

    validated_df = validate_responses(Responses(*map(landing.feed_stream, FEEDS)), keys)
    return start_foreach_batch(validated_df, checkpoint_dir, ingest_batch)


def _append_latest(table: KeyedTable, versions: DataFrame) -> DataFrame:
    return table.append(get_latest_rows(versions, table.key))
