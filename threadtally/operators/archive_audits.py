"""Data quality audits for records that the report silently drops or merges."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtally.functions.numbers import null_to_zero
from threadtally.functions.times import month_number, report_month_number
from threadtally.operators.activity import (
    union_activity,
    get_author_names,
    dated_activity,
    get_named_authors,
)
from threadtally.operators.frames import single_row_df, union_all
from threadtally.operators.skew import salted_join
from threadtally.schemas import POST, REPLY, USER, Entity, Tables
from threadtally.sources.scratch import materialize

# Foreign keys as (source entity, column, target entity). The archive does not enforce them.
FOREIGN_KEYS = (
    (POST, "owner_id", USER),
    (POST, "user_id", USER),
    (REPLY, "user_id", USER),
    (REPLY, "post_id", POST),
)


def reconcile_report(tables: Tables, as_of: date | None = None) -> DataFrame:
    """Count posts and replies by outcome: the first matching drop reason, or ``counted``."""
    drop_reasons = {
        "no_actor": F.col("actor_id").isNull(),
        "unknown_actor": F.col("has_profile").isNull(),
        "no_name": F.col("username").isNull(),
        "no_time": F.col("too_late").isNull(),
        "after_as_of": F.col("too_late"),
    }
    outcome = F.coalesce(
        *(F.when(condition, reason) for reason, condition in drop_reasons.items()),
        F.lit("counted"),
    )
    actor_counts = (
        union_activity(tables.posts, tables.replies)
        .groupBy(
            "type",
            "actor_id",
            (month_number("posted") > report_month_number(as_of)).alias("too_late"),
        )
        .count()
        .join(
            get_author_names(tables.users).withColumn("has_profile", F.lit(True)),
            "actor_id",
            "left",
        )
        .select("type", outcome.alias("outcome"), "actor_id", "count")
    )
    all_outcomes = (
        single_row_df(actor_counts.sparkSession)
        .select(F.explode(F.lit([POST.name, REPLY.name])).alias("type"))
        .withColumn("outcome", F.explode(F.lit([*drop_reasons, "counted"])))
    )
    return (
        union_all([actor_counts, all_outcomes])
        .groupBy("type", "outcome")
        .agg(
            null_to_zero(F.sum("count")).alias("n_rows"),
            F.count_distinct("actor_id").alias("n_actors"),
        )
    )


def find_dangling_references(tables: Tables) -> DataFrame:
    """Return referenced user and post IDs that are missing from the archive."""

    def find_missing_keys(source: Entity, column: str, target: Entity) -> DataFrame:
        target_keys = getattr(tables, target.table).select(
            F.col(target.key).alias("missing_id")
        )
        return (
            getattr(tables, source.table)
            .where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("missing_id"))
            .agg(
                F.count("*").alias("n_rows"),
                F.min("posted").alias("first_posted"),
                F.max("posted").alias("last_posted"),
            )
            .join(target_keys, "missing_id", "left_anti")
            .select(F.lit(f"{source.table}.{column}").alias("reference"), "*")
        )

    return union_all(find_missing_keys(*foreign_key) for foreign_key in FOREIGN_KEYS)


def find_shared_names(tables: Tables) -> DataFrame:
    """Return users with duplicate display names and each user's share of that name's activity."""
    actor_counts = (
        dated_activity(tables.posts, tables.replies).groupBy("actor_id").count()
    )
    authors = materialize(
        get_named_authors(tables.users)
        .join(actor_counts, "actor_id", "left")
        .select("actor_id", "username", null_to_zero("count").alias("n_activities"))
    )
    shared_names = (
        authors.groupBy("username")
        .agg(
            F.count("*").alias("n_namesakes"), F.sum("n_activities").alias("name_total")
        )
        .where(F.col("n_namesakes") > 1)
    )
    return salted_join(authors, shared_names, "username", spread_by="actor_id").select(
        F.col("actor_id").alias("user_id"),
        "username",
        "n_namesakes",
        "n_activities",
        F.try_divide("n_activities", "name_total").alias("share"),
    )
