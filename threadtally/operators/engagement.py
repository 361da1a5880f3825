"""User engagement and retention metrics. Operators take ``activity.dated_activity`` rows.

Each operator pre-aggregates to one row per actor and month, day or hour. Window partition sizes
are therefore bounded by the date range, regardless of how active a single actor is.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadtally.functions.links import extract_link_hosts
from threadtally.functions.numbers import (
    WIDE_INTEGER,
    null_to_zero,
    integer_divide,
    sum_where,
)
from threadtally.functions.times import (
    epoch_day,
    format_month_label,
    month_number,
    utc_date,
    utc_hour,
)
from threadtally.operators.activity import (
    union_activity,
    get_author_names,
    format_month_labels,
    sum_by_type,
)
from threadtally.operators.frames import fill_gaps, union_all
from threadtally.schemas import Tables

ROLLUP_LEVELS = {
    "total": (),
    "year": ("year",),
    "month": ("month",),
    "year_lang": ("year", "lang"),
    "year_qualifier": ("year", "qualifier"),
    "lang_qualifier": ("lang", "qualifier"),
}
HOURS_PER_WEEK = 7 * 24


def count_by_actor_month(activity: DataFrame) -> DataFrame:
    """Return ``(actor_id, month_no, count)`` for each actor's active months."""
    return activity.groupBy("actor_id", "month_no").count()


def rollup_activity(activity: DataFrame) -> DataFrame:
    """Count posts, replies and distinct actors at each level in ``ROLLUP_LEVELS``.

    Requires the ``lang`` and ``qualifier`` columns. Pre-aggregated rows are repartitioned by actor
    before being expanded to the rollup levels. Actors are then deduplicated within each partition,
    whereas grouping sets would shuffle every expanded row.
    """

    def build_grouping_key(level: str, dimensions: Sequence[str]) -> Column:
        def dim_or_null(name: str) -> Column:
            return (
                F.col(name)
                if name in dimensions
                else F.lit(None).cast("string").alias(name)
            )

        period = F.coalesce(dim_or_null("year"), dim_or_null("month")).alias("period")
        return F.struct(
            F.lit(level).alias("level"),
            period,
            dim_or_null("lang"),
            dim_or_null("qualifier"),
        )

    grouping_keys = F.array(*starmap(build_grouping_key, ROLLUP_LEVELS.items()))
    group_cols = ["level", "period", "lang", "qualifier"]
    return (
        activity.groupBy("actor_id", "month_no", "lang", "qualifier")
        .agg(*sum_by_type(F.lit(1)))
        .repartition("actor_id")
        .withColumn("month", format_month_label(F.col("month_no")))
        .withColumn("year", F.substring_index("month", "-", 1))
        .select("actor_id", "n_posts", "n_replies", F.inline(grouping_keys))
        .groupBy("actor_id", *group_cols)
        .agg(*_sum_columns("n_posts", "n_replies"))
        .groupBy(group_cols)
        .agg(*_sum_columns("n_posts", "n_replies"), F.count("*").alias("n_actors"))
    )


def count_by_weekday_hour(activity: DataFrame) -> DataFrame:
    """Return activity counts and shares for all 168 UTC hours of the week. Weekday 1 is Monday."""
    hour_of_week = F.weekday(utc_date("posted")) * 24 + utc_hour("posted")
    actor_counts = activity.groupBy(hour_of_week.alias("cell"), "actor_id").agg(
        *sum_by_type(F.lit(1))
    )
    all_hours = activity.sparkSession.range(0, HOURS_PER_WEEK, 1, 1).toDF("cell")
    n_activities = F.col("n_posts") + F.col("n_replies")
    return (
        union_all([actor_counts, all_hours])
        .groupBy("cell")
        .agg(
            *_sum_columns("n_posts", "n_replies"), F.count("actor_id").alias("n_actors")
        )
        .select(
            (integer_divide(F.col("cell"), 24) + 1).cast("int").alias("weekday"),
            (F.col("cell") % 24).cast("int").alias("hour"),
            "n_posts",
            "n_replies",
            "n_actors",
            F.try_divide(
                n_activities, F.sum(n_activities).over(Window.partitionBy())
            ).alias("share"),
        )
    )


def compute_concentration(activity: DataFrame) -> DataFrame:
    """Compute monthly activity concentration metrics.

    The metrics are the top actor's share, the minimum number of actors accounting for half of the
    activity, and the Gini index. All three are derived from a histogram of per-actor counts. A month
    with n activities has fewer than sqrt(2n) distinct counts, so this avoids sorting individual
    actors or comparing them pairwise.
    """
    count, n_actors = F.col("count"), F.col("actors")
    month_window = Window.partitionBy("month_no")
    higher_counts_window = month_window.orderBy(F.desc("count")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    histogram = (
        count_by_actor_month(activity)
        .groupBy("month_no", "count")
        .agg(F.count("*").alias("actors"))
        .withColumns(
            {
                "total": F.sum(count * n_actors).over(month_window),
                "total_above": null_to_zero(
                    F.sum(count * n_actors).over(higher_counts_window)
                ),
                "actors_above": null_to_zero(
                    F.sum(n_actors).over(higher_counts_window)
                ),
            }
        )
    )
    remaining_to_half = integer_divide(F.col("total") + 1, 2) - F.col("total_above")
    actors_needed = F.least(
        n_actors, integer_divide(remaining_to_half + count - 1, count)
    )
    diff_to_higher_counts = F.col("total_above") - F.col("actors_above") * count
    pairwise_diff_sum = F.sum(n_actors.cast(WIDE_INTEGER) * diff_to_higher_counts).cast(
        "double"
    )
    return format_month_labels(
        histogram.groupBy("month_no", "total")
        .agg(
            F.sum(n_actors).alias("n_actors"),
            (F.max(count) / F.col("total")).alias("top_share"),
            sum_where(remaining_to_half > 0, actors_needed).alias("n_for_half"),
            (
                pairwise_diff_sum / (F.sum(n_actors) * F.col("total").cast("double"))
            ).alias("gini"),
        )
        .select("month_no", "n_actors", "total", "top_share", "n_for_half", "gini")
    )


def compute_user_lifecycle(activity: DataFrame) -> DataFrame:
    """Count active (new, retained or returned) and lapsed actors per month."""
    idle_months = F.col("pause")
    monthly_counts = (
        _with_idle_months(count_by_actor_month(activity))
        .groupBy("month_no")
        .agg(
            F.count("*").alias("n_active"),
            F.count_if(idle_months.isNull()).alias("n_new"),
            F.count_if(idle_months == 0).alias("n_retained"),
            F.count_if(idle_months > 0).alias("n_returned"),
        )
    )
    previous_active = F.lag("n_active", 1, 0).over(Window.orderBy("month_no"))
    all_months = fill_gaps(monthly_counts, "month_no")
    return format_month_labels(
        all_months.withColumn("n_lapsed", previous_active - F.col("n_retained"))
    )


def cohort_retention(activity: DataFrame) -> DataFrame:
    """Compute retention by cohort (first active month) and ``age`` in months."""
    cohort_counts = (
        count_by_actor_month(activity)
        .withColumn("cohort", F.min("month_no").over(Window.partitionBy("actor_id")))
        .groupBy("cohort", "month_no")
        .agg(F.count("*").alias("n_active"))
        .withColumn("last_month", F.max("month_no").over(Window.partitionBy()))
    )
    cohort_size = F.max("n_active").over(Window.partitionBy("cohort"))
    return fill_gaps(
        cohort_counts, "month_no", ["cohort"], last=F.col("last_month")
    ).select(
        format_month_label(F.col("cohort")).alias("cohort"),
        (F.col("month_no") - F.col("cohort")).alias("age"),
        cohort_size.alias("cohort_size"),
        "n_active",
        (F.col("n_active") / cohort_size).alias("retention"),
    )


def count_rolling_active_actors(
    activity: DataFrame, window_sizes: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Return exact distinct actor counts for the trailing windows ending on each day.

    An actor is counted from each active day until the window expires or their next active day,
    whichever comes first. Each actor-day thus produces one entry and one exit event per window,
    regardless of its size in days, and a running sum of the daily deltas gives the result.
    """
    day = F.col("day_no")
    next_day = F.lead(day).over(Window.partitionBy("actor_id").orderBy(day))
    # At most one row per day and gap length, regardless of the number of actors.
    gap_counts = (
        activity.groupBy("actor_id", epoch_day("posted").alias("day_no"))
        .count()
        .withColumn("days_to_next", F.least(next_day - day, F.lit(max(window_sizes))))
        .groupBy("day_no", "days_to_next")
        .agg(F.count("*").alias("actors"), F.sum("count").alias("count"))
    )
    span = F.col("span")
    is_entry = span == 0
    entries = sum_where(is_entry, "actors")
    daily_deltas = (
        gap_counts.withColumn("span", F.explode(F.lit([0, *window_sizes])))
        .groupBy((day + F.least(span, "days_to_next")).alias("day_no"))
        .agg(
            sum_where(is_entry, "count").alias("n_activities"),
            *(
                (entries - sum_where(span == days, "actors")).alias(f"net_{days}")
                for days in window_sizes
            ),
        )
    )
    cumulative_window = Window.orderBy(day).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    last_active_day = F.max(F.when(F.col("n_activities") > 0, day)).over(
        Window.partitionBy()
    )
    return fill_gaps(daily_deltas, "day_no", last=last_active_day).select(
        F.date_from_unix_date(day).alias("day"),
        "n_activities",
        *(
            F.sum(f"net_{days}").over(cumulative_window).alias(f"active_{days}")
            for days in window_sizes
        ),
    )


def find_streaks(activity: DataFrame) -> DataFrame:
    """Return each actor's streaks of consecutive active months and the idle months before each."""
    month = F.col("month_no")
    # Gaps and islands: the month number minus the row number is constant within a streak.
    streak_id = month - F.row_number().over(
        Window.partitionBy("actor_id").orderBy(month)
    )
    return (
        _with_idle_months(count_by_actor_month(activity))
        .withColumn("run", streak_id)
        .groupBy("actor_id", "run")
        .agg(
            format_month_label(F.min(month)).alias("first_month"),
            format_month_label(F.max(month)).alias("last_month"),
            F.count("*").cast("int").alias("n_months"),
            F.sum("count").alias("n_activities"),
            F.min_by("pause", month).alias("idle_before"),
        )
        .drop("run")
    )


def user_summary(tables: Tables) -> DataFrame:
    """Return activity counts, date range and main language per user, including inactive users."""
    actor_aggregates = (
        union_activity(tables.posts, tables.replies, "lang")
        .where(F.col("actor_id").isNotNull())
        .withColumn("month_no", month_number("posted"))
        .groupingSets(
            [["actor_id", "month_no"], ["actor_id", "lang"]],
            "actor_id",
            "month_no",
            "lang",
        )
        .agg(
            (F.grouping("lang") == 0).alias("by_lang"),
            *sum_by_type(F.lit(1)),
            F.min("posted").alias("first_posted"),
            F.max("posted").alias("last_posted"),
        )
    )
    lang_sort_key = F.struct(-(F.col("n_posts") + F.col("n_replies")), "lang")
    actor_stats = actor_aggregates.groupBy("actor_id").agg(
        sum_where(F.col("by_lang"), "n_posts").alias("n_posts"),
        sum_where(F.col("by_lang"), "n_replies").alias("n_replies"),
        F.min("first_posted").alias("first_posted"),
        F.max("last_posted").alias("last_posted"),
        F.count("month_no").alias("active_months"),
        F.min(F.when(F.col("lang").isNotNull(), lang_sort_key)).lang.alias("main_lang"),
    )
    return (
        get_author_names(tables.users)
        .join(actor_stats, "actor_id", "left")
        .fillna(0, ["n_posts", "n_replies", "active_months"])
        .withColumnRenamed("actor_id", "user_id")
    )


def count_links_by_host_month(activity: DataFrame) -> DataFrame:
    """Count links and distinct actors per month and lowercased host. Requires ``content``."""
    return format_month_labels(
        activity.select(
            "month_no",
            "actor_id",
            F.explode(extract_link_hosts("content")).alias("host"),
        )
        .groupBy("month_no", "host")
        .agg(
            F.count("*").alias("n_links"),
            F.count_distinct("actor_id").alias("n_actors"),
        )
    )


def _with_idle_months(actor_months: DataFrame) -> DataFrame:
    """Add ``pause``: idle months since the actor's previous active month, or null for the first."""
    previous_month = F.lag("month_no").over(
        Window.partitionBy("actor_id").orderBy("month_no")
    )
    return actor_months.withColumn("pause", F.col("month_no") - previous_month - 1)


def _sum_columns(*names: str) -> list[Column]:
    return [null_to_zero(F.sum(name)).alias(name) for name in names]
