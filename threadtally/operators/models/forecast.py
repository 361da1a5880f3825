"""Forecast monthly activity per display name with seasonal exponential smoothing.

Most series are too short and bursty to fit individually, so two components are fitted globally.
The first is yearly seasonality, estimated from the monthly totals. Each deseasonalized series is
then reduced to a fast and a slow smoothed level. The second is the blend weights of these levels,
fitted by backtesting at earlier forecast origins whose actuals are known.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtally.functions.numbers import sum_where
from threadtally.functions.times import format_month_label, report_month_number
from threadtally.operators.models.regression import COEFFICIENT_DECIMALS, weighted_sum
from threadtally.sources.scratch import materialize

# Smoothing factor (alpha) per level: the weight given to the latest month.
SMOOTHING = {"quick_level": 0.7, "slow_level": 0.15}
BACKTESTS = 6
MIN_MONTHS_FOR_SEASONS = 24

_RADIANS_PER_MONTH = 2 * np.pi / 12


def forecast_activity(counts: DataFrame, start: date, horizon: int = 3) -> DataFrame:
    """Forecast ``horizon`` months per name from the month of ``start``, using only prior months."""
    start_month = report_month_number(start)
    history = materialize(counts.where(F.col("month_no") < start_month))
    seasonal_factor = _fit_season(history)
    origins = [start_month - horizon * lag for lag in range(BACKTESTS + 1)]
    deseasonalized = history.withColumn("adjusted", F.col("count") / seasonal_factor)
    levels = materialize(_compute_smoothed_levels(deseasonalized, origins, horizon))
    blended_level = _fit_blend(levels.where(F.col("origin") < start_month))
    return (
        levels.where(F.col("origin") == start_month)
        .withColumn(
            "month_no",
            F.explode(F.lit(list(range(start_month, start_month + horizon)))),
        )
        .select(
            "username",
            format_month_label(F.col("month_no")).alias("month"),
            "last_count",
            F.round(
                F.greatest(blended_level * seasonal_factor, F.lit(0.0)),
                COEFFICIENT_DECIMALS,
            ).alias("forecast"),
        )
    )


def _compute_smoothed_levels(
    history: DataFrame, origins: list[int], horizon: int
) -> DataFrame:
    """Compute each name's levels before each origin and its mean ``outcome`` over the horizon."""
    age = F.col("origin") - 1 - F.col("month_no")
    return (
        history.repartition("username")
        .withColumn("origin", F.explode(F.lit(origins)))
        .groupBy("username", "origin")
        .agg(
            *(
                sum_where(
                    age >= 0, F.col("adjusted") * alpha * F.pow(1 - alpha, age)
                ).alias(name)
                for name, alpha in SMOOTHING.items()
            ),
            sum_where(age == 0, "count").alias("last_count"),
            (sum_where(age.between(-horizon, -1), "adjusted") / horizon).alias(
                "outcome"
            ),
            F.bool_or(age >= 0).alias("has_history"),
        )
        .where("has_history")
    )


def _fit_season(history: DataFrame) -> Column:
    """Fit a sinusoid with a log-linear trend and return the seasonal factor for ``month_no``.

    Low-volume months, such as those before data collection ramped up, are down-weighted. The factor
    is 1 if the history is too short or does not cover every calendar month.
    """
    monthly_totals = sorted(history.groupBy("month_no").sum("count").collect())
    months_of_year = {month_no % 12 for month_no, _ in monthly_totals}
    if len(monthly_totals) < MIN_MONTHS_FOR_SEASONS or len(months_of_year) < 12:
        return F.lit(1.0)
    months, totals = np.array(monthly_totals, dtype=float).T
    angles = months * _RADIANS_PER_MONTH
    terms = np.array(
        [np.cos(angles), np.sin(angles), months - months.mean(), np.ones_like(months)]
    )
    weights = np.sqrt(np.minimum(totals, np.median(totals)))
    coefficients = np.linalg.lstsq(
        (terms * weights).T, np.log(totals) * weights, rcond=1e-6
    )[0][:2]
    angle = F.col("month_no") * _RADIANS_PER_MONTH
    return F.exp(weighted_sum([F.cos(angle), F.sin(angle)], coefficients))


def _fit_blend(backtests: DataFrame) -> Column:
    """Blend the levels by least squares, regularized towards equal weights when data is scarce."""
    levels = [F.col(name) for name in SMOOTHING]
    moments = backtests.agg(
        *(
            F.sum(left * right)
            for left in levels
            for right in (*levels, F.col("outcome"))
        )
    )
    sums = np.reshape(moments.fillna(0.0).first(), (len(levels), -1))
    weights = np.linalg.lstsq(
        sums[:, :-1] + np.eye(len(levels)), sums[:, -1] + 1 / len(levels)
    )[0]
    return weighted_sum(levels, weights)
