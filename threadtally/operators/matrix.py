"""The report in wide format: one row per month and one column per display name.

Display names make poor column names: they may be empty, contain dots or backticks, collide with
``month`` or differ only by case. Columns are therefore named by position, and each stores its
display name in the column metadata under ``username``.

A schema must fit in one process and a row in one task, so only an explicit list of names can be
pivoted. The full matrix is split into blocks, whose schema is independent of the number of names.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtally.functions.numbers import integer_divide, sum_where
from threadtally.functions.values import nested_literal
from threadtally.operators.activity import format_month_labels
from threadtally.operators.frames import single_row_df
from threadtally.operators.report import MonthRange, join_calendar, rank_series
from threadtally.sources.scratch import materialize

NAMES_PER_BLOCK = 1_000


def pivot_activity(counts: DataFrame, usernames: Iterable[str]) -> DataFrame:
    """Pivot to one row per ``month_no``, with ``series_0``, ``series_1``, ... in name order.

    ``month_total`` covers all names, including those not in ``usernames``.
    """

    def build_series_column(index: int, username: str) -> Column:
        count = sum_where(F.col("username") == username, "count")
        return count.alias(f"series_{index}", metadata={"username": username})

    columns = starmap(build_series_column, enumerate(sorted(set(usernames))))
    return counts.groupBy("month_no").agg(*columns, F.sum("count").alias("month_total"))


def activity_matrix(
    counts: DataFrame, usernames: Iterable[str], as_of: date | None = None
) -> DataFrame:
    """Join ``pivot_activity`` to the calendar spanning all names, sorted by ascending month."""
    return (
        join_calendar(pivot_activity(counts, usernames), as_of)
        .drop("month_start")
        .orderBy("month")
    )


def build_matrix_blocks(
    counts: DataFrame, as_of: date | None = None, width: int = NAMES_PER_BLOCK
) -> DataFrame:
    """Build the full matrix for any number of names, split into blocks of ``width`` columns.

    Each row is ``(month, block, usernames, counts)``, with both arrays sorted by name.
    """
    cells = materialize(counts)
    block = integer_divide(F.col("series_index"), width).alias("block")
    with_block = cells.join(rank_series(cells).select("username", block), "username")
    dense = MonthRange.of(cells, as_of).fill(
        with_block.repartition("block"), by=["block", "username"]
    )
    entries = F.sort_array(F.collect_list(F.struct("username", "count")))
    arrays = entries["username"].alias("usernames"), entries["count"].alias("counts")
    return format_month_labels(dense.groupBy("month_no", "block").agg(*arrays))


def build_block_legend(blocks: DataFrame) -> DataFrame:
    """Return ``(block, place, username)``: each name's 0-based index in ``build_matrix_blocks``."""
    latest_month = blocks.where(F.col("month") == blocks.agg(F.max("month")).scalar())
    return latest_month.select(
        "block", F.posexplode("usernames").alias("place", "username")
    )


def legend(matrix: DataFrame) -> DataFrame:
    """Map each series column of a matrix to its display name."""
    usernames = {
        f.name: f.metadata["username"]
        for f in matrix.schema
        if "username" in f.metadata
    }
    entries = F.explode(nested_literal(usernames, "map<string, string>"))
    return single_row_df(matrix.sparkSession).select(
        entries.alias("column", "username")
    )
