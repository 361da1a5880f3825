"""Segment names such as "freecasinobonus" into words with a unigram model.

The vocabulary stays in a DataFrame, so it never has to be pruned. The substrings of each distinct
name are joined against it, and Viterbi then runs on the few that match.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtally.operators.frames import single_row_df
from threadtally.operators.skew import salted_join
from threadtally.sources.scratch import materialize

MAX_WORD_LETTERS = 24
# Maximum DNS label length. Longer runs of letters are split into consecutive names.
MAX_NAME_LETTERS = 63
# Minimum relative frequency assigned to explicitly listed seed words.
LISTED_WORD_FREQUENCY = 1e-4


class Unigrams(NamedTuple):
    """A unigram model: ``(word, count)`` rows and the total word count."""

    counts: DataFrame
    total: int


def extract_letter_runs(text: Column | str) -> Column:
    """Extract the lowercased runs of letters from a text."""
    return F.regexp_extract_all(
        F.lower(text), F.lit(rf"\p{{L}}{{1,{MAX_NAME_LETTERS}}}"), 0
    )


def count_unigrams(texts: DataFrame, seed_words: Sequence[str] = ()) -> Unigrams:
    """Count the words in the ``text`` column, including ``seed_words`` even if they never occur."""
    corpus_df = texts.select(
        F.explode(extract_letter_runs("text")).alias("word"), F.lit(1).alias("n")
    )
    seeds = F.lit(list(seed_words)).cast("array<string>")
    seed_df = single_row_df(texts.sparkSession).select(F.explode(seeds), F.lit(0))
    counts = materialize(
        corpus_df.union(seed_df).groupBy("word").agg(F.sum("n").alias("count"))
    )
    total = max(
        counts.agg(F.sum("count")).first()[0] or 0, round(1 / LISTED_WORD_FREQUENCY)
    )
    min_count = F.when(
        F.array_contains(seeds, F.col("word")), math.ceil(LISTED_WORD_FREQUENCY * total)
    )
    return Unigrams(counts.withColumn("count", F.greatest("count", min_count)), total)


def segment_names(names: DataFrame, unigrams: Unigrams) -> DataFrame:
    """Return ``(name, words)`` for a materialized DataFrame of distinct, non-empty names."""
    total = unigrams.total

    @F.arrow_udf("array<string>")
    def segment_batch(batch: pa.Array, counts: pa.Array) -> pa.Array:
        rows = zip(batch.to_pylist(), counts.to_pylist())
        words = [
            viterbi_segment(name, dict(word_counts), total)
            for name, word_counts in rows
        ]
        return pa.array(words, pa.list_(pa.string()))

    max_length = F.least(F.length("name") - F.col("start") + 1, F.lit(MAX_WORD_LETTERS))
    substrings = (
        names.withColumn("start", F.explode(F.sequence(F.lit(1), F.length("name"))))
        .withColumn("length", F.explode(F.sequence(F.lit(1), max_length)))
        .select(
            "name", F.substring("name", F.col("start"), F.col("length")).alias("word")
        )
    )
    entry = F.when(F.isnotnull("count"), F.struct("word", "count"))
    return (
        salted_join(substrings, unigrams.counts, "word", spread_by="name", how="left")
        .groupBy("name")
        .agg(F.map_from_entries(F.collect_set(entry)).alias("counts"))
        .select("name", segment_batch("name", "counts").alias("words"))
    )


def viterbi_segment(name: str, counts: Mapping[str, int], total: int) -> list[str]:
    """Return the most likely segmentation of ``name``. Ties go to the longer last word.

    An out-of-vocabulary word gets a pseudo-count of ``0.1 ** len(word)``.
    """

    def log_probability(word: str) -> float:
        return math.log(counts.get(word, 0.1 ** len(word)) / total)

    best = [(0.0, [])]
    for end in range(1, len(name) + 1):
        scores = [
            score + log_probability(name[start:end])
            for start, (score, _) in enumerate(best)
        ]
        start = scores.index(max(scores))
        best.append((scores[start], [*best[start][1], name[start:end]]))
    return best[-1][1]
