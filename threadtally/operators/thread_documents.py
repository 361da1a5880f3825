"""Denormalize the archive into thread documents: each post with its replies and their authors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtally.functions.numbers import null_to_zero, integer_divide
from threadtally.operators.ordered import range_partition
from threadtally.operators.skew import salted_join
from threadtally.schemas import POST, REPLY, Tables
from threadtally.sources.scratch import materialize

PART_SIZE = 100

DOCUMENT_SCHEMA = (
    f"post_id bigint, part bigint, post struct<{POST.schema}, owner_name string>, "
    f"replies array<struct<{REPLY.schema}, user_name string>>"
)


def build_thread_documents(tables: Tables, part_size: int = PART_SIZE) -> DataFrame:
    """Split threads into parts of at most ``part_size`` replies, one ``DOCUMENT_SCHEMA`` row each.

    Replies are ordered by timestamp (nulls last), then by id. Every part repeats the post, which is
    null if it is not stored. A post without replies has one part, and replies without a ``post_id``
    are dropped. Row numbers are computed across partitions from ids and timestamps alone, so a
    long thread never has to fit in one task.
    """

    def join_author_name(
        df: DataFrame, author_column: str, name_column: str, key: str
    ) -> DataFrame:
        names = tables.users.select(
            F.col("id").alias(author_column), F.col("display_name").alias(name_column)
        )
        return salted_join(df, names, author_column, spread_by=key, how="left")

    reply_metadata = tables.replies.dropna(subset="post_id").select(
        "id", "post_id", "posted", "user_id"
    )
    reply_metadata = join_author_name(reply_metadata, "user_id", "user_name", key="id")
    reply_positions = materialize(
        range_partition(
            reply_metadata, F.asc_nulls_last("posted"), "id", by=["post_id"]
        )
        .numbered("place")
        .withColumn("part", integer_divide(F.col("place") - 1, part_size))
    )
    numbered_reply = F.struct(
        "place", F.struct(*REPLY.fields, "user_name").alias("reply")
    )
    reply_parts = (
        tables.replies.join(
            reply_positions.select("id", "user_name", "place", "part"), "id"
        )
        .groupBy("post_id", "part")
        .agg(F.sort_array(F.collect_list(numbered_reply)).reply.alias("replies"))
    )

    last_parts = reply_positions.groupBy("post_id").agg(
        F.max("part").alias("last_part")
    )
    post_parts = (
        join_author_name(tables.posts, "owner_id", "owner_name", key="post_id")
        .join(last_parts, "post_id", "left")
        .select(
            "post_id",
            F.explode(F.sequence(F.lit(0), null_to_zero("last_part"))).alias("part"),
            F.struct(*POST.fields, "owner_name").alias("post"),
        )
    )
    documents = post_parts.join(reply_parts, ["post_id", "part"], "full")
    return documents.withColumn("replies", F.coalesce("replies", F.array()))
