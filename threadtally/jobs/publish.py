"""Jobs that publish reports.

Each output directory is a ``sources.tables.Table``. A new report atomically replaces the previous
one, and ``read_published`` returns the current one.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from threadtally.jobs.collect import stage_validated_records, collect_archive
from threadtally.operators import matrix, report, sketches
from threadtally.operators.accounts import build_account_reports
from threadtally.operators.activity import (
    dated_activity,
    monthly_counts,
    compute_partial_counts,
)
from threadtally.operators.responses import reject_records, get_valid_tables
from threadtally.operators.thread_documents import (
    DOCUMENT_SCHEMA,
    PART_SIZE,
    build_thread_documents,
)
from threadtally.schemas import TIMELINE_FEED, DEFAULT_KEY_MAPPING, KeyMapping
from threadtally.sources.archive import load_tables, load_threads
from threadtally.sources.landing import Landing
from threadtally.sources.scratch import job_space
from threadtally.sources.tables import JsonTable, Table


def publish(df: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the output table with ``df``, and return the rows read back from it."""
    return Table(df.sparkSession, output_dir).replace(df)


def read_published(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest data published to an output directory."""
    return Table(spark, output_dir).read()


@job_space()
def publish_report(
    spark: SparkSession, archive_dir: str, output_dir: str, as_of: date | None = None
) -> DataFrame:
    """Write an archive's gap-filled, stacked monthly series, up to ``as_of`` or today."""
    counts_df = monthly_counts(load_tables(spark, archive_dir))
    return publish(report.stack_activity(counts_df, as_of), output_dir)


@job_space()
def publish_matrix(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str,
    names: Iterable[str] | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Write the wide-format report as the ``matrix`` and ``legend`` tables.

    Each entry in ``names`` gets a column. If omitted, the matrix contains all names, in blocks.
    """
    tables = load_tables(spark, archive_dir)
    matrix_dir = f"{output_dir}/matrix"
    if names is None:
        published_df = publish(
            matrix.build_matrix_blocks(monthly_counts(tables), as_of), matrix_dir
        )
        legend_df = matrix.build_block_legend(published_df)
    else:
        matrix_df = matrix.activity_matrix(
            compute_partial_counts(tables, "month_no"), names, as_of
        )
        published_df = publish(matrix_df, matrix_dir)
        legend_df = matrix.legend(matrix_df)
    publish(legend_df, f"{output_dir}/legend")
    return published_df.orderBy("month")


def collect_and_report(
    spark: SparkSession,
    landing_dir: str,
    archive_dir: str,
    output_dir: str,
    as_of: date | None = None,
    keys: KeyMapping = DEFAULT_KEY_MAPPING,
) -> DataFrame:
    """Ingest landed responses into the archive, then publish its report."""
    collect_archive(spark, landing_dir, archive_dir, keys)
    return publish_report(spark, archive_dir, output_dir, as_of)


@job_space()
def publish_account_reports(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    as_of: date | None = None,
    keys: KeyMapping = DEFAULT_KEY_MAPPING,
) -> DataFrame:
    """Write monthly counts per collected account to ``reports``, and invalid records to ``rejects``."""
    landing = Landing(spark, landing_dir)
    validated_df = stage_validated_records(landing, keys)
    publish(reject_records(validated_df), f"{output_dir}/rejects")
    reports_df = build_account_reports(
        get_valid_tables(validated_df), landing.feed(TIMELINE_FEED), as_of
    )
    table = Table(spark, f"{output_dir}/reports", sorted_by="account_id")
    return table.replace(table.in_ranges(reports_df))


@job_space()
def export_threads(
    spark: SparkSession, archive_dir: str, output_dir: str, part_size: int = PART_SIZE
) -> DataFrame:
    """Export an archive's thread documents as JSON Lines, and return the rows read back."""
    documents_df = build_thread_documents(load_tables(spark, archive_dir), part_size)
    return JsonTable(spark, output_dir, DOCUMENT_SCHEMA).replace(documents_df)


def publish_active_users(
    spark: SparkSession, archive_dir: str, sketch_dir: str
) -> DataFrame:
    """Write one active-user sketch per month, and estimate all periods from the stored sketches."""
    monthly_sketches_df = sketches.build_monthly_actor_sketches(
        dated_activity(*load_threads(spark, archive_dir))
    )
    return sketches.estimate_active_users(publish(monthly_sketches_df, sketch_dir))
