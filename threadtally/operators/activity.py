"""Combine posts and replies into one activity dataset and count it by month and display name.

A post is attributed to its ``owner_id`` and a reply to its ``user_id``. A reply counts in the month
it was posted, whether or not its parent post is stored. Display names are matched exactly, and
users with the same name are merged.

Counts use the integer ``month_no``; ``format_month_labels`` converts it to ``yyyy-MM`` at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtally.functions.numbers import sum_where
from threadtally.functions.times import (
    format_month_label,
    month_number,
    parse_month_label,
)
from threadtally.operators.skew import salted_join
from threadtally.operators.versions import with_posted_timestamp
from threadtally.schemas import POST, REPLY, Entity, Tables


def to_activity(df: DataFrame, entity: Entity, *extra_columns: str) -> DataFrame:
    """Project posts or replies to ``(type, id, actor_id, posted, *extra_columns)``."""
    return df.select(
        F.lit(entity.name).alias("type"),
        F.col(entity.key).alias("id"),
        F.col(entity.actor).alias("actor_id"),
        "posted",
        *extra_columns,
    )


def union_activity(
    posts: DataFrame, replies: DataFrame, *extra_columns: str
) -> DataFrame:
    """Apply ``to_activity`` to posts and replies and union the results."""
    return to_activity(posts, POST, *extra_columns).unionByName(
        to_activity(replies, REPLY, *extra_columns)
    )


def dated_activity(
    posts: DataFrame, replies: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return activity with an actor and timestamp, adding ``month_no``. Needs no user profile."""
    activity = union_activity(posts, replies, *extra_columns)
    valid_activity = activity.where(
        F.col("actor_id").isNotNull() & F.col("posted").isNotNull()
    )
    return valid_activity.withColumn("month_no", month_number("posted"))


def sum_by_type(count: Column | str) -> list[Column]:
    """Return the aggregates ``n_posts`` and ``n_replies``, which sum ``count`` by activity type."""
    return [
        sum_where(F.col("type") == entity.name, count).alias(f"n_{entity.table}")
        for entity in (POST, REPLY)
    ]


def get_author_names(users: DataFrame) -> DataFrame:
    """Return ``(actor_id, username)`` for all stored users."""
    return users.select(
        F.col("id").alias("actor_id"), F.col("display_name").alias("username")
    )


def get_named_authors(users: DataFrame) -> DataFrame:
    """Return the authors included in reports: those with a non-null name, even an empty one."""
    return get_author_names(users).where(F.col("username").isNotNull())


def with_authors(df: DataFrame, entity: Entity, users: DataFrame) -> DataFrame:
    """Add the author's ``username`` to posts or replies, dropping rows with no matching user."""
    authors = get_author_names(users).withColumnRenamed("actor_id", entity.actor)
    joined = salted_join(df, authors, entity.actor, spread_by=entity.key)
    return joined.select(*df.columns, "username")


def activity_with_authors(tables: Tables) -> DataFrame:
    """Return the activity of stored users with their current name and the UTC month."""
    activity = union_activity(tables.posts, tables.replies)
    joined = salted_join(
        activity, get_author_names(tables.users), "actor_id", spread_by="id"
    )
    return with_utc_month(joined.select("type", "id", "actor_id", "username", "posted"))


def with_utc_month(df: DataFrame) -> DataFrame:
    """Add the UTC ``month`` of ``posted`` (a timestamp or epoch seconds), propagating nulls."""
    return with_posted_timestamp(df).withColumn(
        "month", format_month_label(month_number("posted"))
    )


def format_month_labels(df: DataFrame) -> DataFrame:
    """Replace ``month_no`` with a ``month`` label as the first column."""
    other_columns = [name for name in df.columns if name != "month_no"]
    return df.select(
        format_month_label(F.col("month_no")).alias("month"), *other_columns
    )


def parse_month_labels(df: DataFrame) -> DataFrame:
    """Invert ``format_month_labels``, for example to build a report from stored counts."""
    return df.withColumn("month_no", parse_month_label("month")).drop("month")


def count_by_actor(
    activity: DataFrame, authors: DataFrame, *group_columns: str
) -> DataFrame:
    """Return ``(username, *group_columns, count)`` per actor, without merging identical names.

    Aggregating before the join keeps its input small, even for the most active actor.
    """
    counts = activity.groupBy("actor_id", *group_columns).count()
    return counts.join(authors, "actor_id").select("username", *group_columns, "count")


def count_by_name(
    activity: DataFrame, authors: DataFrame, *group_columns: str
) -> DataFrame:
    """Return ``(month_no, username, *group_columns, count)``, including null months and names."""
    monthly = activity.withColumn("month_no", month_number("posted"))
    return (
        count_by_actor(monthly, authors, "month_no", *group_columns)
        .groupBy("month_no", "username", *group_columns)
        .agg(F.sum("count").alias("count"))
    )


def count_monthly_posts(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Count the posts of stored users by month and name."""
    return count_by_name(to_activity(posts, POST), get_author_names(users))


def count_monthly_replies(replies: DataFrame, users: DataFrame) -> DataFrame:
    """Count the replies of stored users by month and name."""
    return count_by_name(to_activity(replies, REPLY), get_author_names(users))


def count_activity_by_type(tables: Tables) -> DataFrame:
    """Count the posts and replies of stored users by month, name and activity type."""
    activity = union_activity(tables.posts, tables.replies)
    return count_by_name(activity, get_author_names(tables.users), "type")


def monthly_counts(tables: Tables) -> DataFrame:
    """Return ``(month_no, username, count)`` for all activity with a timestamp and a username."""
    return count_by_name(
        dated_activity(tables.posts, tables.replies), get_named_authors(tables.users)
    )


def compute_partial_counts(tables: Tables, *group_columns: str) -> DataFrame:
    """Count the same activity as ``monthly_counts`` by actor and ``group_columns``.

    ``group_columns`` may include ``month_no``. Operators that sum their input anyway can use this
    instead of ``monthly_counts`` to avoid a shuffle.
    """
    activity = dated_activity(tables.posts, tables.replies)
    return count_by_actor(activity, get_named_authors(tables.users), *group_columns)


def with_month_share(counts: DataFrame) -> DataFrame:
    """Add each name's ``share`` of the monthly total. The broadcast side has one row per month."""
    totals = counts.groupBy("month_no").agg(F.sum("count").alias("month_total"))
    return counts.join(F.broadcast(totals), "month_no").select(
        *counts.columns, (F.col("count") / F.col("month_total")).alias("share")
    )


def count_by_local_month(tables: Tables, time_zone: str) -> DataFrame:
    """Count activity by name and month, with separate counts for ``time_zone`` and UTC."""
    month_by_zone = F.create_map(
        F.lit("local"), "local_month_no", F.lit("utc"), "month_no"
    )
    return format_month_labels(
        dated_activity(tables.posts, tables.replies)
        .withColumn(
            "local_month_no", month_number(F.from_utc_timestamp("posted", time_zone))
        )
        .groupBy("actor_id", "month_no", "local_month_no")
        .count()
        .join(get_named_authors(tables.users), "actor_id")
        .select(
            "username", "count", F.explode(month_by_zone).alias("calendar", "month_no")
        )
        .groupBy("month_no", "username")
        .agg(
            sum_where(F.col("calendar") == "local", "count").alias("local_count"),
            sum_where(F.col("calendar") == "utc", "count").alias("utc_count"),
        )
    )
