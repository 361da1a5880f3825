"""Small arithmetic helpers for counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The product of two counts can overflow bigint on a large archive.
WIDE_INTEGER = "decimal(38, 0)"


def null_to_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows that match ``condition``, returning 0 if none do."""
    return null_to_zero(
        F.sum(F.when(condition, F.col(value) if isinstance(value, str) else value))
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))
