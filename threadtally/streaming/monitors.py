"""Streaming monitors for request health and per-account collection progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadtally.functions.bodies import NO_FIELDS_SCHEMA
from threadtally.functions.numbers import null_to_zero
from threadtally.functions.times import cursor_text, utc_hour_start
from threadtally.operators.frames import union_all
from threadtally.operators.responses import summarize_pages, parse_bodies
from threadtally.schemas import FEEDS, TIMELINE_FEED, Feed
from threadtally.sources.landing import Landing
from threadtally.streaming.batches import deduplicate_stream, start_foreach_batch
from threadtally.streaming.outputs import LiveTable, checkpoint_path

_HOURS = LiveTable(
    "hours",
    "source string, hour_start timestamp, "
    "n_responses bigint, n_bad bigint, n_empty bigint, n_records bigint",
    key=["source", "hour_start"],
    sorted_by="source",
)
_CURSORS = LiveTable(
    "cursors",
    "account_id bigint, n_pages bigint, oldest timestamp, before_id bigint, cursor_text string, "
    "finished boolean, last_seq bigint",
    key=["account_id"],
)


def stream_fetch_health(landing: Landing, output_dir: str) -> StreamingQuery:
    """Maintain hourly counts of responses, failures, empty responses and records for each feed."""

    def get_response_outcomes(feed: Feed) -> DataFrame:
        timestamped_df = landing.feed_stream(feed).where(
            F.col("fetched_at").isNotNull()
        )
        return parse_bodies(timestamped_df, feed, NO_FIELDS_SCHEMA).select(
            F.lit(feed.name).alias("source"),
            utc_hour_start("fetched_at").alias("hour_start"),
            "seq",
            F.array_size("body.records").alias("length"),
        )

    record_count = F.col("length")
    metrics = {
        "n_responses": F.count("*"),
        "n_bad": F.count_if(record_count.isNull()),
        "n_empty": F.count_if(record_count == 0),
        "n_records": null_to_zero(F.sum(record_count)),
    }

    def update_hourly_metrics(responses: DataFrame, batch_id: int) -> None:
        batch_counts = responses.groupBy(*_HOURS.key).agg(
            *(expr.alias(name) for name, expr in metrics.items())
        )
        partial_counts = union_all(
            [batch_counts, _HOURS.touched_by(batch_counts, output_dir, before=batch_id)]
        )
        totals = partial_counts.groupBy(*_HOURS.key).agg(
            *(F.sum(name).alias(name) for name in metrics)
        )
        _HOURS.update(totals, output_dir, batch_id)

    responses = union_all(map(get_response_outcomes, FEEDS))
    deduplicated_responses = deduplicate_stream(responses, responses.columns)
    return start_foreach_batch(
        deduplicated_responses, checkpoint_path(output_dir), update_hourly_metrics
    )


def read_fetch_health(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the hourly metrics for each feed as of the latest batch."""
    return _HOURS.read(spark, output_dir)


def stream_account_cursors(landing: Landing, output_dir: str) -> StreamingQuery:
    """Track each account's resume cursor and whether its latest valid page ended pagination."""

    def update_cursors(pages: DataFrame, batch_id: int) -> None:
        is_valid = F.col("n_records").isNotNull()
        page_cursors = pages.select(
            "account_id",
            is_valid.cast("bigint").alias("n_pages"),
            F.col("oldest.posted").alias("oldest"),
            F.col("oldest.post_id").alias("before_id"),
            F.col("n_records").eqNullSafe(0).alias("finished"),
            F.when(is_valid, F.col("seq")).alias("last_seq"),
        )
        oldest_position = F.min(
            F.when(F.col("oldest").isNotNull(), F.struct("oldest", "before_id"))
        )
        cursors = (
            union_all(
                [
                    page_cursors,
                    _CURSORS.touched_by(page_cursors, output_dir, before=batch_id),
                ]
            )
            .groupBy("account_id")
            .agg(
                F.sum("n_pages").alias("n_pages"),
                oldest_position.alias("position"),
                F.max(F.struct("last_seq", "finished")).alias("last_page"),
            )
            .select("account_id", "n_pages", "position.*", "last_page.*")
            .withColumn("cursor_text", cursor_text("oldest"))
        )
        _CURSORS.update(cursors, output_dir, batch_id)

    pages = summarize_pages(
        landing.feed_stream(TIMELINE_FEED).dropna(subset="account_id")
    )
    return start_foreach_batch(
        deduplicate_stream(pages, ["seq"]), checkpoint_path(output_dir), update_cursors
    )


def read_account_cursors(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each account's cursor as of the latest batch."""
    return _CURSORS.read(spark, output_dir).drop("last_seq")
