"""Queries that parse, audit and ingest raw API responses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from threadtally.jobs import collect, merge
from threadtally.jobs.publish import (
    collect_and_report,
    publish,
    publish_account_reports,
)
from threadtally.operators import fetch_audits, responses
from threadtally.operators.listing import list_rows
from threadtally.plans.defaults import YEAR_END_REPORT_DATE
from threadtally.schemas import (
    ARRIVAL_COLUMNS,
    ENTITIES,
    FEEDS,
    REPLY,
    REPLY_FEED,
    TIMELINE_FEED,
    Responses,
)
from threadtally.sources.archive import Archive
from threadtally.sources.export import ExportReader
from threadtally.sources.replay import FeedReplayer
from threadtally.sources.scratch import scratch_path


def scan_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract valid post records from the timeline responses, with their arrival order."""
    return responses.scan_timeline(ExportReader(spark, data_dir).feed(TIMELINE_FEED))


def scan_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract valid user records from the timeline responses, with their arrival order."""
    return responses.scan_users(ExportReader(spark, data_dir).feed(TIMELINE_FEED))


def scan_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract valid records from the reply responses, with their arrival order."""
    return responses.scan_replies(ExportReader(spark, data_dir).feed(REPLY_FEED))


def reject_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the invalid responses and records, with their rejection reasons."""
    deduped = Responses(
        *map(responses.without_copies, ExportReader(spark, data_dir).responses())
    )
    validated = responses.validate_responses(deduped)
    return publish(responses.reject_records(validated), scratch_path(spark, "rejects"))


def normalize_posted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each raw ``posted`` string to a timestamp, epoch seconds and a cursor string."""
    return responses.normalize_posted(
        responses.extract_posted_texts(ExportReader(spark, data_dir).responses())
    )


def response_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift by counting declared and undeclared keys in the API responses."""
    return fetch_audits.compute_field_drift(ExportReader(spark, data_dir).responses())


def reply_refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the received posts whose replies still need to be fetched."""
    pending_posts = fetch_audits.find_posts_to_refetch(
        ExportReader(spark, data_dir).responses()
    )
    return publish(pending_posts, scratch_path(spark, "refetch"))


def page_refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find timeline pages whose latest request failed and must be retried."""
    return fetch_audits.find_failed_pages(
        ExportReader(spark, data_dir).feed(TIMELINE_FEED)
    )


def vanished_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored replies that are missing from the latest fetch of their thread."""
    export = ExportReader(spark, data_dir)
    return fetch_audits.vanished_replies(export.table(REPLY), export.feed(REPLY_FEED))


def page_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each timeline page was requested from the previous page's end cursor."""
    return fetch_audits.audit_pagination(
        ExportReader(spark, data_dir).feed(TIMELINE_FEED)
    )


def collect_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all responses into a new archive and return its rows."""
    archive_dir = scratch_path(spark, "archive")
    collect.collect_archive(spark, _land_responses(spark, data_dir), archive_dir)
    return list_rows(Archive(spark, archive_dir).read(), *ARRIVAL_COLUMNS)


def resume_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a backfill from the oldest stored post and return the rows it writes."""
    landing_dir = _land_responses(spark, data_dir)
    archive_dir = _create_scratch_archive(spark, data_dir)
    return list_rows(
        collect.resume_backfill(spark, landing_dir, archive_dir), "was_stored"
    )


def refresh_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's rows and their change status after upserting all responses."""
    landing_dir = _land_responses(spark, data_dir)
    archive_dir = _create_scratch_archive(spark, data_dir)
    return list_rows(collect.refresh_archive(spark, landing_dir, archive_dir), "change")


def responses_to_report(
    spark: SparkSession, data_dir: str, as_of: date = YEAR_END_REPORT_DATE
) -> DataFrame:
    """Build an archive from the responses alone and return its gap-filled monthly report."""
    archive_dir = scratch_path(spark, "archive")
    output_dir = scratch_path(spark, "report")
    landing_dir = _land_responses(spark, data_dir)
    report = collect_and_report(spark, landing_dir, archive_dir, output_dir, as_of)
    return report.select("month", "username", "count")


def merge_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stored rows, responses and write logs into one archive and flag conflicts."""
    landing_dir = FeedReplayer(
        ExportReader(spark, data_dir), [*FEEDS, *ENTITIES]
    ).deliver_all()
    sources = list(map(merge.Source, merge.KINDS, [data_dir, landing_dir, landing_dir]))
    merged = merge.merge_collections(spark, sources, scratch_path(spark, "archive"))
    return list_rows(merged, "source", "n_sources", "conflict")


def account_timeline_reports(
    spark: SparkSession, data_dir: str, as_of: date = YEAR_END_REPORT_DATE
) -> DataFrame:
    """Return monthly counts for each collected account's own timeline and threads."""
    output_dir = scratch_path(spark, "accounts")
    return publish_account_reports(
        spark, _land_responses(spark, data_dir), output_dir, as_of
    )


def _land_responses(spark: SparkSession, data_dir: str) -> str:
    return FeedReplayer(ExportReader(spark, data_dir), FEEDS).deliver_all()


def _create_scratch_archive(spark: SparkSession, data_dir: str) -> str:
    return Archive.create(
        spark, scratch_path(spark, "archive"), base=data_dir
    ).root.path
