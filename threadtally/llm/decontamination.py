"""Detect and remove benchmark contamination in training documents.

Text is tokenised by lowercasing ASCII letters and splitting on non-alphanumeric ASCII characters.
Each benchmark item is split into sliding windows of ten words; a shorter item is a single window.
Windows are broadcast only as hashes. Each document position is looked up map-side: first by its
prefix, which gives the window lengths that could start there, and then by the hashes of just those
windows. Each candidate match is verified against the benchmark text, using a salted join to handle
skew from passages shared by many documents. Everything runs in the JVM.

Edge cases: null and empty texts have no words, so they never match. Duplicate items count once. An
item with a null id still matches but is omitted from ``item_ids``. Every document row gets a
result, even if its id is null or duplicated.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtally.functions.values import evaluate_once
from threadtally.llm.columns import (
    ascii_lower,
    merge_spans,
    null_to_empty,
    exclude_spans,
    positions,
    span,
    total_span_length,
)
from threadtally.llm.documents import (
    document_key,
    join_document_results,
    unpack_with_text,
    without,
)
from threadtally.operators.frames import select_with_barrier, union_all
from threadtally.operators.skew import salted_join
from threadtally.sources.scratch import ScratchSpace, materialize

WINDOW_WORDS = 10
# Larger sets of benchmark hashes are broadcast in chunks of this size, with one scan per chunk.
BROADCAST_BYTES = 128 * 2**20

# List each character so Java's regex engine uses a bitmap instead of testing ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
_SEPARATOR_PATTERN = f"[{_SEPARATORS}]*"
# Upper bound on the broadcast size per window: its hash, plus its prefix hash and length.
_BYTES_PER_WINDOW = 64
# Prefix length in words, capped at the length of the shortest window.
_PREFIX_WORDS = 3


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``(doc_id, n_words, n_hit, hit_spans, item_ids)`` for every document row.

    ``benchmark`` must have the columns ``item_id`` and ``text``. Spans are zero-based, half-open
    ranges of word indices.
    """
    n_words = F.regexp_count(null_to_empty("text"), F.lit(_WORD_PATTERN)).cast("long")
    spans = F.coalesce("spans", F.array())
    return (
        docs.select(document_key(), n_words.alias("n_words"))
        .join(find_contamination(docs, benchmark, window_words), "doc", "left")
        .select(
            "doc.doc_id",
            "n_words",
            total_span_length(spans).alias("n_hit"),
            spans.alias("hit_spans"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents that contain any benchmark window."""
    return without(
        docs,
        find_contamination(docs, _clear_item_ids(benchmark), window_words).select(
            "doc"
        ),
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return all documents with contaminated words and their trailing separators removed."""
    contamination = find_contamination(docs, _clear_item_ids(benchmark), window_words)
    joined = join_document_results(docs, contamination.select("doc", "spans"))
    text, spans = F.col("row.text"), F.col("spans")
    remaining_text = evaluate_once(
        F.regexp_extract_all(text, F.lit(_WORD_PATTERN + _SEPARATOR_PATTERN), 0),
        lambda words: F.array_join(exclude_spans(words, spans), ""),
    )
    cleaned_text = F.concat(
        F.regexp_extract(text, "^" + _SEPARATOR_PATTERN, 0), remaining_text
    )
    return unpack_with_text(
        joined, F.when(spans.isNull(), text).otherwise(cleaned_text)
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return a materialized table of ``(doc, spans, item_ids)`` for contaminated documents."""
    with ScratchSpace(docs.sparkSession) as scratch:
        windows = scratch.keep(_benchmark_windows(benchmark, window_words))
        n_windows, min_length = windows.agg(F.count("*"), F.min("length")).first()
        n_chunks = math.ceil(max(n_windows, 1) * _BYTES_PER_WINDOW / broadcast_bytes)
        prefix_words = min(min_length or 1, _PREFIX_WORDS)
        chunks = (
            windows.where(F.pmod(F.hash("window"), n_chunks) == i)
            for i in range(n_chunks)
        )
        candidates = union_all(
            scratch.keep(_scan(docs, chunk, prefix_words)) for chunk in chunks
        )
        hits = salted_join(candidates, windows, "window", spread_by="doc")
        hits_by_doc = hits.groupBy("doc").agg(
            F.collect_set(span(F.col("start"), F.col("start") + F.col("length"))).alias(
                "hits"
            ),
            F.flatten(F.collect_set("item_ids")).alias("item_ids"),
        )
        return materialize(
            hits_by_doc.select(
                "doc",
                merge_spans(F.col("hits.start"), F.col("hits.end")).alias("spans"),
                F.sort_array(F.array_distinct("item_ids")).alias("item_ids"),
            )
        )


def _clear_item_ids(benchmark: DataFrame) -> DataFrame:
    """Null out item ids so that matches on a widely shared prompt do not carry large id lists."""
    return benchmark.select(F.lit(None).cast("long").alias("item_id"), "text")


def _extract_words() -> Column:
    return F.regexp_extract_all(
        ascii_lower(null_to_empty("text")), F.lit(_WORD_PATTERN), 0
    )


def _benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return ``(window, length, item_ids)`` per distinct window, with words joined by spaces."""

    def build_windows(words: Column) -> Column:
        count = F.greatest(
            F.size(words) - window_words + 1, F.least(F.size(words), F.lit(1))
        )
        return F.transform(
            positions(count), lambda start: F.slice(words, start + 1, window_words)
        )

    return (
        benchmark.select(
            "item_id",
            F.explode(evaluate_once(_extract_words(), build_windows)).alias("words"),
        )
        .groupBy(
            F.array_join("words", " ").alias("window"), F.size("words").alias("length")
        )
        .agg(F.collect_set("item_id").alias("item_ids"))
    )


def _scan(docs: DataFrame, windows: DataFrame, prefix_words: int) -> DataFrame:
    """Return ``(doc, start, window)`` for document windows matching a benchmark window's hash."""

    def hash_prefix(start: Column) -> Column:
        return F.xxhash64(
            *(F.get("words", start + offset) for offset in range(prefix_words))
        )

    split_windows = windows.select(F.split("window", " ").alias("words"), "length")
    prefixes = split_windows.select(
        hash_prefix(F.lit(0)).alias("opening"), "length"
    ).distinct()
    hashes = split_windows.select(F.xxhash64("words").alias("hash"))
    words = F.slice("words", F.col("start") + 1, F.col("length"))
    return (
        select_with_barrier(docs, document_key(), _extract_words().alias("words"))
        .withColumn("start", F.explode(positions(F.size("words") - prefix_words + 1)))
        .join(F.broadcast(prefixes), hash_prefix(F.col("start")) == F.col("opening"))
        .join(F.broadcast(hashes), F.xxhash64(words) == F.col("hash"), "left_semi")
        .select("doc", "start", F.array_join(words, " ").alias("window"))
    )
