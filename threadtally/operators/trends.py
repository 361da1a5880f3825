"""Monthly activity trends per name. Operators take the output of ``activity.monthly_counts``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadtally.functions.numbers import WIDE_INTEGER, null_to_zero
from threadtally.operators.activity import format_month_labels
from threadtally.operators.report import MonthRange, clip_months
from threadtally.sources.scratch import materialize

MONTHS_PER_YEAR = 12


def monthly_leaders(counts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's ``top_n`` most active names with their previous month's rank, however low.

    No month is ranked in full. Spark keeps the top ``top_n`` rows before the shuffle, and the
    previous rank is computed by counting higher-ranked names. Both broadcast tables have at most
    ``top_n`` rows per month.
    """
    sparse_counts = materialize(counts)
    rank_window = Window.partitionBy("month_no").orderBy(F.desc("count"), "username")
    leaders = sparse_counts.withColumn("rank", F.row_number().over(rank_window)).where(
        F.col("rank") <= top_n
    )
    previous_counts = sparse_counts.withColumn("month_no", F.col("month_no") + 1)
    leader_previous_counts = previous_counts.join(
        F.broadcast(leaders), ["month_no", "username"], "left_semi"
    ).select(
        "month_no", F.col("username").alias("leader"), F.col("count").alias("mark")
    )
    ranks_at_or_above = (F.col("count") > F.col("mark")) | (
        (F.col("count") == F.col("mark")) & (F.col("username") <= F.col("leader"))
    )
    previous_ranks = (
        previous_counts.join(F.broadcast(leader_previous_counts), "month_no")
        .where(ranks_at_or_above)
        .groupBy("month_no", F.col("leader").alias("username"))
        .agg(F.count("*").alias("previous_rank"))
    )
    ranked = leaders.join(F.broadcast(previous_ranks), ["month_no", "username"], "left")
    return format_month_labels(
        ranked.select("month_no", "rank", "username", "count", "previous_rank")
    )


def activity_trend(counts: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return each name's gap-filled series with trend metrics.

    Adds the month-over-month change, prior-year count, 12-month moving average and running total.
    """
    series_window = Window.partitionBy("username").orderBy("month_no")
    running_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rolling_total = F.col("running_total") - F.lag(
        "running_total", MONTHS_PER_YEAR, 0
    ).over(series_window)
    months_in_window = F.least(
        F.row_number().over(series_window), F.lit(MONTHS_PER_YEAR)
    )
    sparse_counts = materialize(counts)
    return format_month_labels(
        MonthRange.of(sparse_counts, as_of)
        .fill(sparse_counts)
        .withColumn("running_total", F.sum("count").over(running_window))
        .select(
            "month_no",
            "username",
            "count",
            (F.col("count") - F.lag("count").over(series_window)).alias("change"),
            F.lag("count", MONTHS_PER_YEAR).over(series_window).alias("year_ago"),
            (rolling_total / months_in_window).alias("mean_12"),
            "running_total",
        )
    )


def detect_activity_spikes(
    counts: DataFrame,
    as_of: date | None = None,
    min_count: int = 10,
    z_threshold: int = 3,
) -> DataFrame:
    """Find months whose z-score against the name's previous 12 months exceeds ``z_threshold``.

    Inactive months contribute nothing to the sums, so no gap filling is needed. The comparison uses
    integer arithmetic, scaled by 12, so that rounding cannot turn an exact tie into a spike.
    """
    sparse_counts = materialize(clip_months(counts, as_of))
    first_month = MonthRange.of(sparse_counts, as_of).first
    count = F.col("count").cast(WIDE_INTEGER)
    baseline_window = (
        Window.partitionBy("username")
        .orderBy("month_no")
        .rangeBetween(-MONTHS_PER_YEAR, -1)
    )
    total = F.col("total").cast(WIDE_INTEGER)
    scaled_deviation = count * MONTHS_PER_YEAR - total
    scaled_variance = F.col("squares") * MONTHS_PER_YEAR - total * total
    return format_month_labels(
        sparse_counts.withColumns(
            {
                "total": null_to_zero(F.sum("count").over(baseline_window)),
                "squares": null_to_zero(F.sum(count * count).over(baseline_window)),
            }
        )
        .where(
            (F.col("count") >= min_count)
            & (F.col("month_no") >= first_month + MONTHS_PER_YEAR)
        )
        .where(
            (scaled_deviation > 0)
            & (scaled_deviation * scaled_deviation > scaled_variance * z_threshold**2)
        )
        .select(
            "month_no",
            "username",
            "count",
            (F.col("total") / MONTHS_PER_YEAR).alias("baseline_mean"),
            (F.sqrt(scaled_variance) / MONTHS_PER_YEAR).alias("baseline_sd"),
        )
    )
