"""Monthly reports of the activity visible to each collected account."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtally.functions.times import report_month_number
from threadtally.operators.activity import (
    dated_activity,
    format_month_labels,
    get_named_authors,
)
from threadtally.operators.frames import fill_gaps, union_all
from threadtally.operators.report import clip_months
from threadtally.operators.skew import salted_join
from threadtally.operators.versions import get_latest_rows
from threadtally.schemas import ENTITIES, Tables
from threadtally.sources.scratch import materialize


def build_account_reports(
    records: Tables, pages: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return ``(account_id, month, username, count)`` for each account's visible posts and replies.

    ``pages`` maps each timeline response ``seq`` to the ``account_id`` it was fetched for. A post
    and its replies are visible to an account if the post is on any of its pages. Counts use the
    latest version of each record, regardless of which account fetched it. An account's report runs
    from its first month with activity to the month of ``as_of``. A month without activity gets one
    row with a null username and a count of 0.
    """
    users, posts, replies = (
        get_latest_rows(df, [e.key]) for e, df in zip(ENTITIES, records)
    )
    accounts = pages.select("seq", "account_id").dropna().distinct()
    visible_posts = (
        records.posts.join(accounts, "seq").select("account_id", "post_id").distinct()
    )

    # Aggregate each thread once, regardless of how many accounts it is visible to.
    activity = clip_months(dated_activity(posts, replies, "post_id"), as_of)
    actor_counts = materialize(
        activity.groupBy("post_id", "month_no", "actor_id").count()
    )
    named_counts = salted_join(
        actor_counts, get_named_authors(users), "actor_id", spread_by="post_id"
    )
    # Materialize both sides of the join so Spark can split partitions skewed by a viral thread.
    counts = materialize(
        materialize(named_counts)
        .join(materialize(visible_posts), "post_id")
        .groupBy("account_id", "month_no", "username")
        .agg(F.sum("count").alias("count"))
    )

    totals = counts.groupBy("account_id", "month_no").agg(F.sum("count").alias("count"))
    filled_totals = fill_gaps(
        totals, "month_no", by=["account_id"], last=report_month_number(as_of)
    )
    report = format_month_labels(
        union_all([counts, filled_totals.where(F.col("count") == 0)])
    )
    return report.select("account_id", "month", "username", "count")
