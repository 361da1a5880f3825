"""Sessionize events by inactivity gap, for user sessions and bursts of thread activity.

Events are pre-aggregated into fixed time slots as wide as the maximum gap, since no such slot can
contain two sessions. This plain aggregation reduces even a bot to one row per slot, and only the
aggregated rows need to be sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadtally.functions.times import MICROS_PER_SECOND
from threadtally.operators.activity import sum_by_type

SESSION_GAP_SECONDS = 1_800


def aggregate_time_slots(
    events: DataFrame, key: str, max_gap_seconds: int, *aggregates: Column
) -> DataFrame:
    """Return ``(key, start, end, *aggregates)`` for each time slot in which a key has events."""
    slot = F.floor(F.unix_seconds("posted") / max_gap_seconds).alias("slot")
    bounds = [F.min("posted").alias("start"), F.max("posted").alias("end")]
    return events.groupBy(key, slot).agg(*bounds, *aggregates).drop("slot")


def merge_intervals(intervals: DataFrame, key: str, max_gap_seconds: int) -> DataFrame:
    """Merge ``(key, start, end, ...)`` rows that overlap or are at most ``max_gap_seconds`` apart.

    All other columns are summed. Merging incrementally gives the same result as merging all rows
    at once.
    """
    sum_columns = [
        name for name in intervals.columns if name not in (key, "start", "end")
    ]
    key_window = Window.partitionBy(key).orderBy("start")
    max_previous_end = F.max("end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = F.unix_micros("start") - F.unix_micros(max_previous_end)
    return (
        intervals.withColumn("opens", gap_micros > max_gap_seconds * MICROS_PER_SECOND)
        .withColumn("stretch", F.count_if("opens").over(key_window))
        .groupBy(key, "stretch")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            *(F.sum(name).alias(name) for name in sum_columns),
        )
        .drop("stretch")
    )


def sessionize_activity(
    activity: DataFrame, max_gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return each actor's sessions with their post and reply counts."""
    slots = aggregate_time_slots(
        activity, "actor_id", max_gap_seconds, *sum_by_type(F.lit(1))
    )
    sessions = merge_intervals(slots, "actor_id", max_gap_seconds)
    return sessions.withColumnsRenamed({"start": "session_start", "end": "session_end"})
