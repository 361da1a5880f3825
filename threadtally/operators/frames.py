"""General DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def single_row_df(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row and no columns, for selecting or exploding literals."""
    return spark.range(0, 1, numPartitions=1).drop("id")


def empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return single_row_df(spark).limit(0).to(schema)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without triggering a Spark job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def semi_join(
    large_df: DataFrame, keys_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``large_df`` whose join key appears in ``keys_df``.

    An outer or anti join from ``keys_df`` would shuffle all of ``large_df``. A semi join lets Spark
    broadcast the keys instead when there are few enough of them.
    """
    return large_df.join(
        keys_df.select(*join_keys).distinct(), list(join_keys), "left_semi"
    )


def select_with_barrier(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select expensive columns behind an optimization barrier.

    Spark inlines a plain projection into every filter pushed through it, and whole-stage codegen
    fuses adjacent operators into one method, which can grow too large to JIT-compile. Emitting the
    row through a generator prevents both.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


def fill_gaps(
    df: DataFrame,
    period_col: str,
    by: Sequence[str] = (),
    first: Column | int | None = None,
    last: Column | int | None = None,
) -> DataFrame:
    """Return one row per group for every month or day number from ``first`` to ``last``.

    ``df`` must have at most one row per group and ``period_col``, so group size is bounded by the
    date range. The bounds default to each group's minimum and maximum period. Out-of-range rows are
    dropped, but their group is still filled. In added rows, all columns except ``by`` and
    ``period_col`` are 0.

    Each row generates the missing periods that follow it, so the dense result is never shuffled.
    """
    window = Window.partitionBy(*by).orderBy(period_col)
    start = end = F.col(period_col)
    if first is not None:
        is_first = F.row_number().over(window) == 1
        start = F.when(is_first, first).otherwise(F.greatest(period_col, F.lit(first)))
    gap_end = F.lead(period_col).over(window) - 1
    end = F.coalesce(gap_end, end) if last is None else F.least(gap_end, F.lit(last))

    periods = F.when(F.col("_start") <= F.col("_end"), F.sequence("_start", "_end"))
    is_original = F.col("_step") == F.col(period_col)
    measures = (
        F.when(is_original, F.col(field.name))
        .otherwise(0)
        .alias(field.name, metadata=field.metadata)
        for field in df.schema
        if field.name not in (period_col, *by)
    )
    return (
        df.withColumns({"_start": start, "_end": end})
        .withColumn("_step", F.explode(periods))
        .select(*by, F.col("_step").alias(period_col), *measures)
    )
