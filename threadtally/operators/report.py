"""Monthly report data for a stacked bar chart with one series per display name.

Operators take sparse ``(month_no, username, count)`` rows. All names share one calendar, from the
earliest month in the data through the end of the ``as_of`` month (default: today in UTC). Later
months are dropped, but a name that is active only in those months keeps a zero-filled series.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadtally.functions.numbers import null_to_zero
from threadtally.functions.times import report_month_number, month_start
from threadtally.operators.activity import format_month_labels, sum_by_type
from threadtally.operators.frames import fill_gaps, union_all
from threadtally.operators.ordered import SLICE_COLUMN, range_partition
from threadtally.sources.scratch import materialize

# About as many series as a reader can tell apart by colour.
CHART_SERIES = 20


class MonthRange(NamedTuple):
    """The first and last month number of a report."""

    first: Column
    last: int

    @classmethod
    def of(cls, counts: DataFrame, as_of: date | None) -> MonthRange:
        """Build the range. Materialize ``counts`` first: it is rescanned for its earliest month."""
        return cls(counts.agg(F.min("month_no")).scalar(), report_month_number(as_of))

    def fill(self, counts: DataFrame, by: Sequence[str] = ("username",)) -> DataFrame:
        """Fill gaps so that each series has a row for every month."""
        return fill_gaps(counts, "month_no", by, self.first, self.last)


def clip_months(counts: DataFrame, as_of: date | None = None) -> DataFrame:
    """Drop rows after the ``as_of`` month."""
    return counts.where(F.col("month_no") <= report_month_number(as_of))


def month_spine(counts: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return the report calendar as ``(month, month_start)`` rows."""
    return join_calendar(counts.select("month_no").distinct(), as_of)


def join_calendar(monthly_metrics: DataFrame, as_of: date | None = None) -> DataFrame:
    """Gap-fill metrics with one row per month to the full calendar and add ``month_start``."""
    metric_columns = [name for name in monthly_metrics.columns if name != "month_no"]
    months = fill_gaps(monthly_metrics, "month_no", last=report_month_number(as_of))
    start = month_start(F.col("month_no")).alias("month_start")
    return format_month_labels(months.select("month_no", start, *metric_columns))


def monthly_totals(counts_by_type: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return each month's total count, counts by ``type`` and number of distinct names."""
    totals = counts_by_type.groupBy("month_no").agg(
        *sum_by_type("count"),
        F.sum("count").alias("total"),
        F.count_distinct("username").alias("n_names"),
    )
    return join_calendar(totals, as_of)


def fill_months(counts: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return one row per calendar month and name, with a count of 0 for inactive months."""
    sparse_counts = materialize(counts)
    return format_month_labels(MonthRange.of(sparse_counts, as_of).fill(sparse_counts))


def stack_activity(counts: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return ``fill_months`` rows with each name's legend index and stacked bar bounds.

    Every month has a row for every name, so a whole month is never sent to one task. The data is
    range-partitioned by name while it is still sparse. Each task gap-fills one partition and
    computes its running totals, offset by the total of the preceding partitions. The offset is
    stored in the partition as a null-username series that sorts first, so the gap-filled report
    needs no join or shuffle.
    """
    partitioned = range_partition(counts, "username")
    calendar = MonthRange.of(partitioned.rows, as_of)
    with_offsets = partitioned._replace(
        rows=union_all(
            [partitioned.rows, _compute_stack_offsets(partitioned.rows, calendar)]
        )
    )
    filled_counts = calendar.fill(
        with_offsets.one_per_task(), by=[SLICE_COLUMN, "username"]
    )

    stack_window = Window.partitionBy(SLICE_COLUMN, "month_no").orderBy("username")
    running_window = stack_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    stacked = filled_counts.withColumns(
        {
            "series_index": F.first("names_below").over(running_window)
            + F.row_number().over(stack_window)
            - 2,
            "stack_top": F.sum("count").over(running_window),
            "month_total": F.first("month_total").over(running_window),
        }
    ).where(F.col("username").isNotNull())
    stack_bottom = (F.col("stack_top") - F.col("count")).alias("stack_bottom")
    return format_month_labels(
        stacked.select(
            "month_no",
            "username",
            "count",
            "series_index",
            stack_bottom,
            "stack_top",
            "month_total",
        )
    )


def _compute_stack_offsets(
    partitioned_counts: DataFrame, calendar: MonthRange
) -> DataFrame:
    """Return the stack offsets and ``month_total`` for each range partition and month.

    ``count`` and ``names_below`` are the total count and number of names in preceding partitions.
    """
    partition_totals = partitioned_counts.groupBy(SLICE_COLUMN, "month_no").agg(
        F.sum("count").alias("height")
    )
    name_counts = partitioned_counts.groupBy(SLICE_COLUMN).agg(
        F.count_distinct("username").alias("n_names")
    )
    month_window = Window.partitionBy("month_no")
    preceding_window = month_window.orderBy(SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        calendar.fill(partition_totals, by=[SLICE_COLUMN])
        .join(name_counts, SLICE_COLUMN)
        .select(
            SLICE_COLUMN,
            "month_no",
            null_to_zero(F.sum("height").over(preceding_window)).alias("count"),
            null_to_zero(F.sum("n_names").over(preceding_window)).alias("names_below"),
            F.sum("height").over(month_window).alias("month_total"),
        )
    )


def sum_by_name(counts: DataFrame) -> DataFrame:
    """Return each name's ``total`` over all months."""
    return counts.groupBy("username").agg(F.sum("count").alias("total"))


def count_series(counts: DataFrame) -> DataFrame:
    """Return a one-row count of distinct names, including any active only after the report date."""
    return counts.agg(F.count_distinct("username").alias("n_series"))


def rank_series(counts: DataFrame) -> DataFrame:
    """Return each name's zero-based legend index (code point order), total and the series count."""
    name_totals = range_partition(sum_by_name(counts), "username")
    return name_totals.numbered("place").select(
        "username",
        (F.col("place") - 1).alias("series_index"),
        name_totals.rows.agg(F.count("*")).scalar().alias("n_series"),
        "total",
    )


def get_top_series(
    counts: DataFrame, as_of: date | None = None, n_series: int = CHART_SERIES
) -> DataFrame:
    """Return gap-filled series for the top names and a final null-username series for the rest."""
    sparse_counts = materialize(clip_months(counts, as_of))
    rank_order = [F.desc("total"), "username"]
    top_names = (
        sum_by_name(sparse_counts)
        .orderBy(*rank_order)
        .limit(n_series - 1)
        .select(
            "username", F.row_number().over(Window.orderBy(*rank_order)).alias("rank")
        )
    )
    series = (
        sparse_counts.join(F.broadcast(top_names), "username", "left")
        .groupBy(
            F.coalesce("rank", F.lit(n_series)).alias("series"),
            F.when(F.col("rank").isNotNull(), F.col("username")).alias("username"),
            "month_no",
        )
        .agg(F.sum("count").alias("count"))
    )
    return format_month_labels(
        MonthRange.of(sparse_counts, as_of).fill(series, by=["series", "username"])
    )
