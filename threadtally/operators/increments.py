"""Incremental maintenance of monthly counts, avoiding a full recompute.

All inputs carry a signed ``weight``: 1 for an existing or inserted row, -1 for a retracted row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtally.functions.numbers import null_to_zero
from threadtally.functions.times import month_number
from threadtally.operators.activity import union_activity, format_month_labels
from threadtally.operators.frames import semi_join
from threadtally.operators.versions import (
    get_latest_rows,
    compute_signed_changes,
    with_stamps,
)
from threadtally.schemas import ARRIVAL_COLUMNS, Tables
from threadtally.sources.scratch import materialize

CELL_KEY = ["month", "username"]


def get_name_versions(users: DataFrame) -> DataFrame:
    """Select ``(actor_id, username)`` and the arrival columns."""
    return users.selectExpr(
        "id AS actor_id", "display_name AS username", *ARRIVAL_COLUMNS
    )


def get_rename_deltas(name_changes: DataFrame) -> DataFrame:
    """Return ``(actor_id, username, direction)``, with -1 for an old name and 1 for a new one."""
    return (
        name_changes.groupBy("actor_id", "username")
        .agg(F.sum("weight").alias("direction"))
        .where(F.col("direction") != 0)
    )


def compute_count_deltas(
    old_activity: DataFrame,
    activity_changes: DataFrame,
    name_changes: DataFrame,
    new_names: DataFrame,
) -> DataFrame:
    """Return ``(month, username, change)`` for every cell whose count changes.

    Deltas have two sources. Changed activity is attributed to its actor's new name, and the
    existing activity of a renamed user is reassigned from the old name to the new one. A user's
    first profile is treated as a rename with no old name.
    """
    renames = get_rename_deltas(name_changes)
    # Spark pushes the semi join below the aggregate when few users were renamed.
    history = _sum_weights_by_actor_month(old_activity).join(
        renames, "actor_id", "left_semi"
    )
    rename_deltas = history.join(renames, "actor_id").withColumn(
        "weight", F.expr("weight * direction")
    )
    activity_deltas = _sum_weights_by_actor_month(activity_changes).join(
        new_names, "actor_id"
    )
    columns = ["month_no", "username", "weight"]
    return format_month_labels(
        activity_deltas.select(columns)
        .union(rename_deltas.select(columns))
        .where(F.col("username").isNotNull())
        .groupBy("month_no", "username")
        .agg(F.sum("weight").alias("change"))
        .where(F.col("change") != 0)
    )


def compute_deltas_from_writes(stored: Tables, writes: Tables) -> DataFrame:
    """Compute the count deltas caused by upserting ``writes`` into the ``stored`` tables."""

    def get_upsert_changes(old: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
        return compute_signed_changes(semi_join(old, new, key), new, key)

    users, posts, replies = map(with_stamps, stored)
    old_activity = union_activity(posts, replies, *ARRIVAL_COLUMNS)
    new_activity = union_activity(writes.posts, writes.replies, *ARRIVAL_COLUMNS)
    old_names = get_name_versions(users)
    new_names = get_name_versions(writes.users)
    return compute_count_deltas(
        old_activity=old_activity.withColumn("weight", F.lit(1)),
        activity_changes=get_upsert_changes(old_activity, new_activity, ["type", "id"]),
        name_changes=materialize(
            get_upsert_changes(old_names, new_names, ["actor_id"])
        ),
        new_names=get_latest_rows(old_names.union(new_names), ["actor_id"]),
    )


def get_changed_cells(counts: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return ``(month, username, old_count, new_count)`` per changed cell. Missing cells are 0."""
    old_count = null_to_zero("count")
    return deltas.join(counts, CELL_KEY, "left").select(
        *CELL_KEY,
        old_count.alias("old_count"),
        (old_count + F.col("change")).alias("new_count"),
    )


def merge_cells(counts: DataFrame, changed_cells: DataFrame) -> DataFrame:
    """Upsert the output of ``get_changed_cells`` into the counts, deleting cells that reach 0."""
    upserts = changed_cells.select(*CELL_KEY, F.col("new_count").alias("count")).where(
        F.col("count") != 0
    )
    return counts.join(changed_cells, CELL_KEY, "left_anti").unionByName(upserts)


def _sum_weights_by_actor_month(activity: DataFrame) -> DataFrame:
    return (
        activity.where(F.col("posted").isNotNull())
        .groupBy("actor_id", month_number("posted").alias("month_no"))
        .agg(F.sum("weight").alias("weight"))
    )
