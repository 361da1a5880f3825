"""Join and aggregate posts with their replies. Threads are flat: a reply's parent is always a post."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtally.functions.numbers import null_to_zero, sum_where
from threadtally.functions.times import month_number, seconds_between
from threadtally.operators.activity import (
    union_activity,
    get_author_names,
    format_month_labels,
)
from threadtally.operators.ordered import range_partition, total
from threadtally.operators.skew import salted_join
from threadtally.operators.timeline import get_replies_for_posts
from threadtally.schemas import POST, Tables

_SAMPLE_BUCKETS = 2**32


def replies_with_parents(posts: DataFrame, replies: DataFrame) -> DataFrame:
    """Inner join replies to their parent posts.

    The result has columns ``(post_id, id, replier_id, posted, owner_id, parent_posted)``.
    """
    reply_metadata = replies.select(
        "post_id", "id", F.col("user_id").alias("replier_id"), "posted"
    )
    parents = posts.select(
        "post_id", "owner_id", F.col("posted").alias("parent_posted")
    )
    return salted_join(reply_metadata, parents, "post_id", spread_by="id")


def get_replies_to_others(posts: DataFrame, replies: DataFrame) -> DataFrame:
    """Return ``replies_with_parents`` rows whose replier and owner ids are non-null and differ."""
    return replies_with_parents(posts, replies).where(
        F.col("replier_id") != F.col("owner_id")
    )


def with_delay(replies: DataFrame) -> DataFrame:
    """Keep ``replies_with_parents`` rows posted at or after their post; add ``delay`` in seconds."""
    valid_replies = replies.where(F.col("posted") >= F.col("parent_posted"))
    return valid_replies.withColumn("delay", seconds_between("parent_posted", "posted"))


def aggregate_threads(activity: DataFrame) -> DataFrame:
    """Aggregate ``union_activity(posts, replies, "post_id")`` into one state row per thread.

    Posts and replies go through the same two aggregations, per participant and then per thread,
    which avoids a join that a viral thread would skew. A thread may lack its post or its replies.
    """
    is_post = F.col("type") == POST.name
    reply_time = F.when(~is_post, F.col("posted"))
    is_owner = F.col("is_owner")
    has_actor = F.col("actor_id").isNotNull()
    return (
        activity.where(F.col("post_id").isNotNull())
        .groupBy("post_id", "actor_id")
        .agg(
            F.max(is_post).alias("is_owner"),
            F.count_if(~is_post).alias("n_replies"),
            F.min(F.when(reply_time.isNotNull(), F.struct("posted", "id"))).alias(
                "first_reply"
            ),
            F.max(reply_time).alias("last_reply_at"),
        )
        .groupBy("post_id")
        .agg(
            F.max(is_owner).alias("has_post"),
            F.max(F.when(is_owner, F.col("actor_id"))).alias("owner_id"),
            F.sum("n_replies").alias("n_replies"),
            F.count_if(has_actor & (F.col("n_replies") > 0)).alias("n_repliers"),
            sum_where(has_actor & is_owner, "n_replies").alias("n_owner_replies"),
            F.min("first_reply").id.alias("first_reply_id"),
            F.min("first_reply").posted.alias("first_reply_at"),
            F.max("last_reply_at").alias("last_reply_at"),
        )
    )


def summarize_threads(posts: DataFrame, replies: DataFrame) -> DataFrame:
    """Return reply counts, replier counts and first and last reply times for every stored post."""
    return (
        aggregate_threads(union_activity(posts, replies, "post_id"))
        .where("has_post")
        .drop("has_post")
    )


def with_first_answer(posts: DataFrame, replies: DataFrame) -> DataFrame:
    """Add ``answered_at``, another user's first reply time, to posts with a timestamp and owner."""
    replies_to_others = with_delay(get_replies_to_others(posts, replies))
    first_replies = replies_to_others.groupBy("post_id").agg(
        F.min("posted").alias("answered_at")
    )
    eligible_posts = posts.where(
        F.col("posted").isNotNull() & F.col("owner_id").isNotNull()
    )
    return eligible_posts.join(first_replies, "post_id", "left")


def compute_first_reply_delays(posts: DataFrame, replies: DataFrame) -> DataFrame:
    """Return answered post counts and the exact median and p90 first-reply delay per post month."""
    histogram = (
        with_first_answer(posts, replies)
        .withColumn("delay", seconds_between("posted", "answered_at"))
        .groupBy(month_number("posted").alias("month_no"), "delay")
        .agg(F.count("*").alias("posts"), F.count("delay").alias("answered"))
    )
    partitioned = range_partition(histogram, "delay", by=["month_no"])
    month_totals = partitioned.rows.groupBy("month_no").agg(
        F.sum("posts").alias("n_posts"), F.sum("answered").alias("n_answered")
    )

    def percentile(percent: int) -> Column:
        reaches_percentile = F.col("within") * 100 >= F.col("n_answered") * percent
        return F.min(F.when(reaches_percentile, F.col("delay")))

    return format_month_labels(
        partitioned.running(within=total("answered"))
        .join(F.broadcast(month_totals), "month_no")
        .groupBy("month_no", "n_posts", "n_answered")
        .agg(
            percentile(50).alias("median_seconds"), percentile(90).alias("p90_seconds")
        )
    )


def sample_threads(tables: Tables, fraction: float = 0.1, seed: int = 0) -> Tables:
    """Sample whole threads, along with the stored authors of their posts and replies.

    Selection depends only on ``post_id`` and the seed, so it is stable as the archive grows.
    Replies are filtered with the same predicate before they are joined to their posts.
    """
    is_sampled = (
        F.pmod(F.xxhash64(F.lit(seed), "post_id"), _SAMPLE_BUCKETS)
        < fraction * _SAMPLE_BUCKETS
    )
    posts = tables.posts.where(is_sampled)
    replies = get_replies_for_posts(tables.replies.where(is_sampled), posts)
    authors = (
        union_activity(posts, replies).select(F.col("actor_id").alias("id")).distinct()
    )
    return Tables(tables.users.join(authors, "id", "left_semi"), posts, replies)


def list_threads(tables: Tables) -> DataFrame:
    """Return every post with its owner's name (null if unknown) and reply count."""
    names = get_author_names(tables.users).withColumnRenamed("actor_id", "owner_id")
    posts = salted_join(
        tables.posts, names, "owner_id", spread_by="post_id", how="left"
    )
    return posts.join(
        tables.replies.groupBy("post_id").count(), "post_id", "left"
    ).select(
        "post_id", "owner_id", "username", null_to_zero("count").alias("n_replies")
    )
