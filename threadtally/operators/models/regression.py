"""Linear models as column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RIDGE_PENALTY = 0.01
# The last digits of floating-point sums depend on task order. Round for reproducible results.
COEFFICIENT_DECIMALS = 6


def weighted_sum(terms: Sequence[Column], coefficients: Iterable[float]) -> Column:
    """Return the linear combination of ``terms`` with rounded ``coefficients``."""
    return sum(
        term * round(float(coef), COEFFICIENT_DECIMALS)
        for term, coef in zip(terms, coefficients)
    )


def fit_probability(
    examples: DataFrame, label: Column, features: Sequence[Column]
) -> Column:
    """Fit a logistic regression and return an expression for the probability ``label`` is true.

    Features must not be null. If ``examples`` does not contain both classes, no model can be
    fitted and every row gets the smoothed base rate.
    """
    n_examples, n_positives = examples.agg(F.count("*"), F.count_if(label)).first()
    if n_positives in (0, n_examples):
        return F.lit((n_positives + 1) / (n_examples + 2))

    feature_vector = array_to_vector(
        F.array(*(feature.cast("double") for feature in features))
    )
    train_df = examples.select(
        label.cast("double").alias("label"), feature_vector.alias("features")
    )
    model = GeneralizedLinearRegression(
        family="binomial", regParam=RIDGE_PENALTY, tol=1e-3
    ).fit(train_df)
    log_odds = weighted_sum(
        [F.lit(1), *features], [model.intercept, *model.coefficients]
    )
    return 1 / (1 + F.exp(-log_odds))
