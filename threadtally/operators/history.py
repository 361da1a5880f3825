"""History derived from the write logs: ingest progress, display name changes and row updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtally.functions.times import format_month_label, month_number
from threadtally.operators.frames import semi_join, union_all
from threadtally.operators.ordered import (
    running_max,
    range_partition,
    running_min,
    total,
)
from threadtally.operators.versions import get_earliest_rows
from threadtally.schemas import (
    ARRIVAL_COLUMNS,
    ENTITIES,
    POST,
    SOURCE_COLUMN,
    Entity,
    Tables,
)


def ingest_progress(logs: Tables) -> DataFrame:
    """Return cumulative distinct key counts per table and the post time range after each batch."""

    def get_progress_events(entity: Entity, log: DataFrame) -> list[DataFrame]:
        first_seen = log.groupBy(entity.key).agg(F.min("seq").alias("seq"))
        batch_rows = (
            log.select("seq", "posted") if entity is POST else log.select("seq")
        )
        return [
            batch_rows,
            first_seen.select("seq", F.lit(entity.table).alias("new_in")),
        ]

    batch_stats = (
        union_all(
            df
            for entity, log in zip(ENTITIES, logs)
            for df in get_progress_events(entity, log)
        )
        .groupBy(F.col("seq").alias("batch_id"))
        .agg(
            *(F.count_if(F.col("new_in") == e.table).alias(e.table) for e in ENTITIES),
            F.min("posted").alias("page_oldest"),
            F.max("posted").alias("page_newest"),
        )
    )
    metrics = {
        **{f"n_{entity.table}": total(entity.table) for entity in ENTITIES},
        "oldest": running_min("page_oldest"),
        "newest": running_max("page_newest"),
    }
    return (
        range_partition(batch_stats, "batch_id")
        .running(**metrics)
        .select("batch_id", *metrics)
    )


def build_name_history(user_log: DataFrame) -> DataFrame:
    """Build each user's display name history (SCD Type 2), with the ``seq`` range of each period.

    A period is emitted by the row that ends it: the first version with a different name or, for the
    current period, a sentinel row that sorts after all versions.
    """
    sort_columns = ["closing", *ARRIVAL_COLUMNS]
    versions = user_log.select(
        "id", "display_name", *ARRIVAL_COLUMNS, F.lit(False).alias("closing")
    )
    sentinels = user_log.select("id", F.lit(True).alias("closing"))
    name_changed = ~F.col("display_name").eqNullSafe(F.col("previous.display_name"))
    boundaries = (
        range_partition(
            union_all([versions, sentinels]).distinct(), *sort_columns, by=["id"]
        )
        .preceding(
            previous=running_max(F.struct(*sort_columns, "display_name")),
            versions_before=total(F.lit(1)),
        )
        .where(F.col("previous").isNull() | name_changed | F.col("closing"))
        .select("id", "versions_before", "seq", "display_name")
    )
    periods = range_partition(boundaries, "versions_before", by=["id"]).preceding(
        start=running_max(F.struct("versions_before", "seq", "display_name")),
        period_no=total(F.lit(1)),
    )
    return periods.where(F.col("period_no") > 0).select(
        "id",
        "period_no",
        "start.display_name",
        F.col("start.seq").alias("from_seq"),
        F.col("seq").alias("to_seq"),
        (F.col("versions_before") - F.col("start.versions_before")).alias("n_versions"),
    )


def build_change_feed(stored: DataFrame, log: DataFrame, entity: Entity) -> DataFrame:
    """Return the log's inserts and updates with their changed columns, skipping no-op updates."""
    value_columns = sorted(name for name in entity.fields if name != entity.key)
    existing_rows = semi_join(stored.select(*entity.fields), log, [entity.key])
    # Stored rows have null arrival columns, so they sort before their logged versions.
    versions = range_partition(
        union_all([log.distinct(), existing_rows]), *ARRIVAL_COLUMNS, by=[entity.key]
    )
    with_previous = versions.preceding(
        previous=running_max(F.struct(*ARRIVAL_COLUMNS, *value_columns))
    )
    is_insert = F.col("previous").isNull()
    changed_columns = F.concat_ws(
        ",",
        *(
            F.when(~F.col(name).eqNullSafe(F.col("previous")[name]), name)
            for name in value_columns
        ),
    )
    return with_previous.where(
        F.col("seq").isNotNull() & (is_insert | (changed_columns != ""))
    ).select(
        *ARRIVAL_COLUMNS,
        entity.key,
        F.when(is_insert, "insert").otherwise("update").alias("change"),
        F.when(is_insert, "").otherwise(changed_columns).alias("changed_columns"),
    )


def get_names_at_arrival(user_log: DataFrame, reply_log: DataFrame) -> DataFrame:
    """Return each reply with its author's name at first arrival and their current name.

    This is an as-of join done in one sorted pass: each author's profiles and replies are sorted by
    arrival, after a leading row that holds the author's latest profile.
    """
    profiles = (
        user_log.select(
            F.col("id").alias("user_id"),
            F.struct(*ARRIVAL_COLUMNS, "display_name").alias("profile"),
            F.explode(F.array("seq", F.lit(None))).alias("known_at"),
        )
        .groupBy("user_id", "known_at")
        .agg(F.max("profile").alias("profile"))
    )
    replies = get_earliest_rows(reply_log, ["id"]).selectExpr(
        "id", "user_id", "seq AS known_at"
    )
    # Nulls sort first: the leading row has a null known_at, and profile rows have a null reply id.
    timeline = range_partition(
        union_all([profiles, replies]), "known_at", "id", by=["user_id"]
    ).running(
        then=running_max(F.when(F.col("known_at").isNotNull(), F.col("profile"))),
        now=running_max("profile"),
    )
    return timeline.dropna(subset="id").select(
        "id",
        "user_id",
        F.col("known_at").alias("first_seq"),
        F.col("then.display_name").alias("name_at_arrival"),
        F.col("now.display_name").alias("current_name"),
    )


def summarize_compaction(
    entity: Entity, versions: DataFrame, current_rows: DataFrame
) -> DataFrame:
    """Count a table's current rows and the versions they superseded, per month."""
    month = format_month_label(month_number("posted")) if entity.actor else F.lit(None)
    version_counts = (
        versions.select(entity.key, SOURCE_COLUMN, *ARRIVAL_COLUMNS)
        .distinct()
        .groupBy(entity.key)
        .count()
    )
    return (
        current_rows.join(version_counts, entity.key)
        .groupBy(
            F.lit(entity.table).alias("table_name"),
            F.coalesce(month, F.lit("none")).alias("month"),
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.sum(F.col("count") - 1).alias("n_replaced"),
            F.max("seq").alias("max_seq"),
        )
    )
