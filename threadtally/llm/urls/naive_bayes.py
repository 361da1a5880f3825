"""Binary multinomial naive Bayes. The vocabulary is a DataFrame, so it scales to any size."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtally.functions.numbers import null_to_zero
from threadtally.operators.skew import salted_join
from threadtally.sources.scratch import materialize

SMOOTHING = 0.1


class NaiveBayes(NamedTuple):
    """A fitted model: the positive class's prior log odds and additive ``(word, weight)`` rows."""

    prior: float
    weights: DataFrame


def fit_naive_bayes(examples: DataFrame, smoothing: float = SMOOTHING) -> NaiveBayes:
    """Fit on ``(words, label)`` rows with boolean labels. An empty class is never predicted."""
    n_positive = F.count_if("label")
    n_negative = F.count_if(~F.col("label"))
    counts = materialize(
        examples.select(F.explode("words").alias("word"), "label")
        .groupBy("word")
        .agg(n_positive.alias("positive"), n_negative.alias("negative"))
    )
    totals = counts.agg(
        *(F.sum(F.col(c) + smoothing).alias(c) for c in counts.columns[1:])
    ).first()

    def log_likelihood(count_column: str) -> Column:
        return F.log((F.col(count_column) + smoothing) / F.lit(totals[count_column]))

    log_sizes = [
        math.log(n) if n else -math.inf
        for n in examples.agg(n_positive, n_negative).first()
    ]
    prior = log_sizes[0] - log_sizes[1] if log_sizes[0] > -math.inf else -math.inf
    weight = log_likelihood("positive") - log_likelihood("negative")
    return NaiveBayes(prior, counts.select("word", weight.alias("weight")))


def log_odds(df: DataFrame, model: NaiveBayes, key_columns: Sequence[str]) -> DataFrame:
    """Score each row's ``words`` and return its key columns with ``log_odds``.

    Out-of-vocabulary words contribute 0. The key is repeated for every word, so it should be short.
    """
    words = df.select(*key_columns, F.explode_outer("words").alias("word"))
    # Sum as decimals so that the result does not depend on row order.
    total_weight = F.sum(F.col("weight").cast("decimal(18, 12)")).cast("double")
    return (
        salted_join(words, model.weights, "word", spread_by=key_columns[0], how="left")
        .groupBy(*key_columns)
        .agg((null_to_zero(total_weight) + model.prior).alias("log_odds"))
    )
