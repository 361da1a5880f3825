"""Skew-tolerant row numbers and running aggregates over groups of any size.

A Spark window processes each group in a single task. Here rows are range-partitioned into slices of
roughly equal size, so a large group spans many tasks. The window runs within each slice, and its
results are then merged with the partial aggregates of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadtally.functions.numbers import null_to_zero
from threadtally.sources.scratch import materialize

SLICE_COLUMN = "_slice"
_GROUP_COLUMN = "_group"


class MergeableAggregate(NamedTuple):
    """An aggregate of ``value`` whose partial results can be merged."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


def total(value: Column | str) -> MergeableAggregate:
    """Define a running sum, which is 0 when there are no non-null values."""
    return MergeableAggregate(
        value, F.sum, lambda left, right: null_to_zero(left) + null_to_zero(right)
    )


def running_min(value: Column | str) -> MergeableAggregate:
    """Define a running minimum that ignores nulls."""
    return MergeableAggregate(value, F.min, F.least)


def running_max(value: Column | str) -> MergeableAggregate:
    """Define a running maximum that ignores nulls.

    For a struct that starts with the sort columns, this forward-fills the last non-null struct.
    """
    return MergeableAggregate(value, F.max, F.greatest)


class OrderedSlices(NamedTuple):
    """Materialized rows with a ``SLICE_COLUMN`` id that increases with group key and sort order."""

    rows: DataFrame
    by: Sequence[str]
    order: Sequence[Column | str]
    n_slices: int

    def one_per_task(self) -> DataFrame:
        """Repartition by slice so that per-slice windows and aggregates need no further shuffle.

        A single slice is returned unchanged, leaving Spark to partition it by group.
        """
        if self.n_slices == 1:
            return self.rows
        return self.rows.repartitionById(self.n_slices, SLICE_COLUMN)

    def numbered(self, name: str) -> DataFrame:
        """Add a 1-based row number within each group, as a bigint."""
        return self.running(**{name: total(F.lit(1))})

    def running(self, **aggregates: MergeableAggregate) -> DataFrame:
        """Add a column per aggregate, over the group's rows up to and including the current row."""
        return self._fold(aggregates, last_row=Window.currentRow)

    def preceding(self, **aggregates: MergeableAggregate) -> DataFrame:
        """Add a column per aggregate, over the group's rows before the current row."""
        return self._fold(aggregates, last_row=-1)

    def _fold(
        self, aggregates: dict[str, MergeableAggregate], last_row: int
    ) -> DataFrame:
        slice_window = Window.partitionBy(SLICE_COLUMN, *self.by).orderBy(*self.order)
        running_window = slice_window.rowsBetween(Window.unboundedPreceding, last_row)
        result = self.one_per_task().withColumns(
            {
                name: agg.aggregate(agg.value).over(running_window)
                for name, agg in aggregates.items()
            }
        )
        if self.n_slices == 1:
            carryover_columns = dict.fromkeys(aggregates, F.lit(None))
        else:
            # Wrap the group key in a struct to make the join null-safe.
            group_key = F.struct(F.lit(0), *self.by)
            carryover = _compute_slice_carryover(
                self.rows.withColumn(_GROUP_COLUMN, group_key),
                aggregates,
                bool(self.by),
            )
            result = result.withColumn(_GROUP_COLUMN, group_key).join(
                F.broadcast(carryover), [SLICE_COLUMN, _GROUP_COLUMN], "left"
            )
            carryover_columns = {name: F.col(f"_earlier_{name}") for name in aggregates}
        return result.select(
            *(name for name in self.rows.columns if name != SLICE_COLUMN),
            *(
                agg.merge(carryover_columns[name], F.col(name)).alias(name)
                for name, agg in aggregates.items()
            ),
        )


def range_partition(
    df: DataFrame, *order: Column | str, by: Sequence[str] = ()
) -> OrderedSlices:
    """Range-partition rows into at most one slice per shuffle partition.

    Without ``by``, all rows form one group. A group's rows that tie on ``order`` share a slice.
    """
    # Range boundaries are sampled, so materialize to give all downstream reads the same slices.
    partitioned = df.repartitionByRange(*by, *order)
    materialized = materialize(
        partitioned.withColumn(SLICE_COLUMN, F.spark_partition_id())
    )
    return OrderedSlices(
        materialized, by, order, max(len(materialized.inputFiles()), 1)
    )


def _compute_slice_carryover(
    df: DataFrame, aggregates: dict[str, MergeableAggregate], is_grouped: bool
) -> DataFrame:
    """Compute, for each slice and group, the aggregates over all preceding slices.

    Only the last group of a slice can continue into the next. The result therefore has at most two
    rows per slice, regardless of the number of rows and groups, and is safe to broadcast.
    """
    if is_grouped:
        last_groups = df.groupBy(SLICE_COLUMN).agg(
            F.max(_GROUP_COLUMN).alias(_GROUP_COLUMN)
        )
        df = df.join(F.broadcast(last_groups), _GROUP_COLUMN, "left_semi")
    preceding = (
        Window.partitionBy(_GROUP_COLUMN)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partial_aggregates = df.groupBy(SLICE_COLUMN, _GROUP_COLUMN).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    return partial_aggregates.select(
        SLICE_COLUMN,
        _GROUP_COLUMN,
        *(
            agg.aggregate(name).over(preceding).alias(f"_earlier_{name}")
            for name, agg in aggregates.items()
        ),
    )
