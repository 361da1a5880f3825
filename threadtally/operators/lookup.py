"""Batch key lookups in a large sorted table without a full scan.

The keys are summarised as a bounded number of ranges, which are pushed down to the Parquet scan.
If the files are sorted by that column, min/max statistics let the reader skip nearly every page.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtally.operators.frames import estimate_size_bytes, semi_join

MAX_RANGES = 64
# Each range is evaluated on every scanned row, so merge gaps up to this fraction of its width.
SMALL_GAP_FRACTION = 0.1


def lookup_by_key(
    table: DataFrame,
    keys_df: DataFrame,
    key: Sequence[str],
    sorted_by: str | None = None,
) -> DataFrame:
    """Run ``semi_join`` with a range filter on the sort column (default: the last key column).

    ``keys_df`` is scanned first to compute the ranges, so it should be cached or materialized.
    """
    return semi_join(
        table.where(build_range_filter(keys_df, sorted_by or key[-1])), keys_df, key
    )


def build_range_filter(
    keys_df: DataFrame, column: str, table: DataFrame | None = None
) -> Column:
    """Build a predicate that covers every non-null value of ``column`` in ``keys_df``.

    Building it scans that column twice. If the target ``table`` is smaller than the column, a full
    table scan is cheaper, so the predicate is a literal true.
    """
    values = keys_df.select(F.col(column).alias("value")).dropna()
    if table is not None and estimate_size_bytes(table) < estimate_size_bytes(values):
        return F.lit(True)
    return _in_ranges(F.col(column), _compute_ranges(values))


def _compute_ranges(values: DataFrame) -> list[tuple]:
    """Return a range per value if there are few, else per occupied bucket (equi-width for ints)."""
    shuffled = values.distinct().orderBy(F.xxhash64("value"))
    sample = [value for (value,) in shuffled.take(MAX_RANGES + 1)]
    if len(sample) <= MAX_RANGES:
        return list(zip(sample, sample))
    bucket = F.lit("all")
    if isinstance(sample[0], int):
        bucket = F.width_bucket(
            "value", F.lit(min(sample)), F.lit(max(sample)), MAX_RANGES - 2
        )
    bounds = values.groupBy(bucket).agg(F.min("value"), F.max("value")).collect()
    return _merge_nearby_ranges(sorted((low, high) for _, low, high in bounds))


def _merge_nearby_ranges(ranges: list[tuple]) -> list[tuple]:
    """Merge sorted ranges separated by small gaps. Keys spread across a table yield one range."""
    merged = ranges[:1]
    for low, high in ranges[1:]:
        start, end = merged[-1]
        if low - end <= SMALL_GAP_FRACTION * (high - low):
            merged[-1] = (start, high)
        else:
            merged.append((low, high))
    return merged


def _in_ranges(value: Column, ranges: Sequence[tuple]) -> Column:
    if len(ranges) > 1:
        return _in_ranges(value, ranges[::2]) | _in_ranges(value, ranges[1::2])
    return value.between(*ranges[0]) if ranges else F.lit(False)
