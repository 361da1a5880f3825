"""Deduplicate passages across a corpus using sliding windows of lines.

A window is three consecutive non-blank lines, compared after trimming whitespace. Its first
occurrence, ordered by ``doc_id`` and then position, is kept. Lines covered by any later occurrence
are removed, including the blank lines between them.

An aggregation finds the first occurrence of each window, and each document then treats its other
windows as duplicates. This avoids skew: even a passage found in a third of the corpus costs one row
per map task and is never a join key. Everything runs in the JVM.

Edge cases: null texts, empty texts and texts shorter than one window are unchanged. A fully
duplicated text becomes empty. Null ids sort first. Rows with the same id and text are treated as
one document and get the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtally.functions.values import evaluate_once
from threadtally.llm.columns import (
    merge_spans,
    exclude_spans,
    positions,
    total_span_length,
)
from threadtally.llm.documents import (
    document_key,
    join_document_results,
    unpack_with_text,
)
from threadtally.operators.frames import select_with_barrier

WINDOW_LINES = 3

_WHITESPACE = " \t\r"
# Two hashes form a 128-bit fingerprint. A single 64-bit hash would collide at 10 ** 10 windows.
_HASH_SEEDS = {"high": 1, "low": 2}


def dedup_lines(docs: DataFrame, window_lines: int = WINDOW_LINES) -> DataFrame:
    """Return ``(doc_id, text, n_lines, n_removed, removed_spans)`` per row, with deduplicated text.

    Spans are zero-based, half-open ranges of line indices in the original text.
    """
    return _find_repeated_spans(docs.select("doc_id", "text"), window_lines).select(
        "row.doc_id",
        _cleaned_text().alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        total_span_length("spans").alias("n_removed"),
        F.col("spans").alias("removed_spans"),
    )


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Remove duplicate passages and drop documents that become blank as a result."""
    with_spans = _find_repeated_spans(docs, window_lines)
    cleaned = select_with_barrier(
        with_spans, "row", "spans", _cleaned_text().alias("text")
    )
    has_content = F.btrim("text", F.lit(_WHITESPACE + "\n")) != ""
    return unpack_with_text(
        cleaned.where((F.size("spans") == 0) | has_content), F.col("text")
    )


def _find_repeated_spans(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return ``(row, lines, spans)`` per document, with duplicate windows merged into spans."""
    joined = join_document_results(docs, _find_first_occurrences(docs, window_lines))
    with_lines = select_with_barrier(
        joined, "row", "firsts", _split_lines(F.col("row.text")).alias("lines")
    )

    def build_spans(non_blank_indices: Column) -> Column:
        windows = positions(F.size(non_blank_indices) - window_lines + 1)
        duplicates = F.array_except(windows, F.coalesce("firsts", F.array()))
        return merge_spans(
            F.transform(duplicates, lambda window: non_blank_indices[window]),
            F.transform(
                duplicates,
                lambda window: non_blank_indices[window + window_lines - 1] + 1,
            ),
        )

    line_indices = F.transform(
        "lines", lambda line, index: F.when(_trim_line(line) != "", index)
    )
    return select_with_barrier(
        with_lines,
        "row",
        "lines",
        evaluate_once(F.array_compact(line_indices), build_spans).alias("spans"),
    )


def _find_first_occurrences(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return ``(doc, firsts)``, the indices of the windows that first occur in each document."""

    def hash_windows(lines: Column) -> Column:
        def hash_window(start: Column) -> Column:
            window = F.slice(lines, start + 1, window_lines)
            return F.struct(
                *(
                    F.xxhash64(F.lit(seed), window).alias(name)
                    for name, seed in _HASH_SEEDS.items()
                )
            )

        return F.transform(positions(F.size(lines) - window_lines + 1), hash_window)

    non_blank_lines = F.array_remove(
        F.transform(_split_lines(F.col("text")), _trim_line), ""
    )
    return (
        docs.select(
            document_key(),
            F.posexplode(evaluate_once(non_blank_lines, hash_windows)).alias(
                "window", "hash"
            ),
        )
        .groupBy("hash.high", "hash.low")
        .agg(F.min(F.struct("doc", "window")).alias("first"))
        .groupBy(F.col("first.doc").alias("doc"))
        .agg(F.collect_list("first.window").alias("firsts"))
    )


def _split_lines(text: Column) -> Column:
    return F.when(text != "", F.split(text, "\n")).otherwise(F.array())


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(_WHITESPACE))


def _cleaned_text() -> Column:
    remaining_text = F.array_join(exclude_spans(F.col("lines"), F.col("spans")), "\n")
    return F.when(F.size("spans") == 0, F.col("row.text")).otherwise(remaining_text)
