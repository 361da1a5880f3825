"""Column expressions for text and for index spans within arrays."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from threadtally.functions.values import evaluate_once


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def positions(count: Column) -> Column:
    """Return the array ``0, 1, ..., count - 1``, which is empty if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def span(start: Column, end: Column) -> Column:
    """Build a struct for the zero-based, half-open interval ``[start, end)``."""
    return F.struct(start.alias("start"), end.alias("end"))


def merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans, given as starts and ends, into sorted disjoint spans.

    With both arrays sorted independently, a gap occurs wherever a start exceeds the previous end.
    This keeps the merge linear, even for one long chain of overlapping spans.
    """

    def merge(sorted_bounds: Column) -> Column:
        def has_gap_before(index: Column) -> Column:
            has_gap = F.get(sorted_bounds.start, index) > F.get(
                sorted_bounds.end, index - 1
            )
            return F.coalesce(has_gap, F.lit(True))

        merged_starts = F.filter(
            sorted_bounds.start, lambda _, index: has_gap_before(index)
        )
        merged_ends = F.filter(
            sorted_bounds.end, lambda _, index: has_gap_before(index + 1)
        )
        return F.zip_with(merged_starts, merged_ends, span)

    return evaluate_once(span(F.sort_array(starts), F.sort_array(ends)), merge)


def total_span_length(spans: Column | str) -> Column:
    """Sum the lengths of non-overlapping spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, x: acc + x.end - x.start
    )


def exclude_spans(items: Column, spans: Column) -> Column:
    """Return the array elements outside ``spans``, which must already be merged."""
    starts = F.array_prepend(spans.end, 0)
    ends = F.array_append(spans.start, F.size(items))
    return F.flatten(
        F.zip_with(
            starts, ends, lambda start, end: F.slice(items, start + 1, end - start)
        )
    )
