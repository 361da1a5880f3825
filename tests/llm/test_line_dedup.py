"""Tests for line deduplication against hand-computed cases and a sequential reference."""

import random

from pyspark.sql import functions as F

from tests.llm.corpus import documents, sort_rows, collect_sorted_rows
from threadtally.llm.line_dedup import dedup_lines, remove_repeated_lines


def reference_dedup_lines(rows):
    seen = set()
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        non_blank_indices = [i for i, line in enumerate(lines) if line.strip(" \t\r")]
        for indices in zip(
            non_blank_indices, non_blank_indices[1:], non_blank_indices[2:]
        ):
            window = tuple(lines[i].strip(" \t\r") for i in indices)
            if window in seen:
                removed.update(range(indices[0], indices[2] + 1))
            seen.add(window)
        remaining_lines = (line for i, line in enumerate(lines) if i not in removed)
        yield doc_id, "\n".join(remaining_lines), len(removed)


def test_keeps_first_occurrence_and_merges_overlapping_spans(spark):
    docs = [
        (1, "a\nb\nc\nd"),
        (2, "x\na\n\n b \nc\nd\ny\na\nb"),
        (3, "a\nb\nc\nd"),
        (4, "p\nq\nr\n-\np\nq\nr"),
        (5, "a\nb"),
        (6, ""),
        (7, None),
    ]
    assert collect_sorted_rows(
        dedup_lines(documents(spark, docs, "lines spans n_lines"))
    ) == [
        (1, "a\nb\nc\nd", 4, 0, []),
        (2, "x\ny\na\nb", 9, 5, [(1, 6)]),
        (3, "", 4, 4, [(0, 4)]),
        (4, "p\nq\nr\n-", 7, 3, [(4, 7)]),
        (5, "a\nb", 2, 0, []),
        (6, "", 0, 0, []),
        (7, None, 0, 0, []),
    ]


def test_matches_reference_on_random_and_very_long_documents(spark, as_if_large):
    rng = random.Random(1)
    lines = ["", " ", "a ", *"abcdefg"]
    docs = [
        (i, "\n".join(rng.choices(lines, k=rng.randrange(1, 15)))) for i in range(200)
    ]
    docs += [(200 + i, "same\npassage\neverywhere") for i in range(100)]
    docs.append((999, "\n".join(str(rng.randrange(60)) for _ in range(100_000))))
    result = dedup_lines(documents(spark, docs)).select("doc_id", "text", "n_removed")
    assert collect_sorted_rows(result) == sort_rows(reference_dedup_lines(docs))


def test_preserves_extra_columns_and_drops_emptied_documents(spark):
    rows = [(None, "a\nb\nc"), (1, "a\nb\nc"), (2, "a\nb\nc\nown"), (3, None), (4, "")]
    docs = documents(
        spark, [*rows, (5, "x\ny\nz"), (5, "x\ny\nz")], "row doc firsts a.b"
    )
    docs = docs.withColumn("n_chars", F.lit(-1).cast("long"))
    cleaned = remove_repeated_lines(docs)
    assert cleaned.dtypes == docs.dtypes
    assert collect_sorted_rows(cleaned.select("doc_id", "text", "n_chars", "row")) == [
        (2, "own", 3, "extra"),
        (3, None, -1, "extra"),
        (4, "", -1, "extra"),
        (5, "x\ny\nz", -1, "extra"),
        (5, "x\ny\nz", -1, "extra"),
        (None, "a\nb\nc", -1, "extra"),
    ]
