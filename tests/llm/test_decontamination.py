"""Tests for benchmark decontamination against hand-computed cases and a brute-force reference."""

import random

from pyspark.sql import functions as F

from tests.llm.corpus import documents, sort_rows, collect_sorted_rows, table
from threadtally.llm.decontamination import (
    contamination_report,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)

# Synthetic benchmark items.
NUMBER_WORDS = "one two three four five six seven eight nine ten eleven"
BENCHMARK_ITEMS = [
    (1, NUMBER_WORDS),
    (1, NUMBER_WORDS),
    (2, "Été chaud"),
    (3, "?!"),
    (4, None),
    (None, "secret"),
]
DOCS = [
    (1, "Say: ONE, two-three four five six seven_eight nine\nten! Then stop."),
    (2, "one two three four five six seven eight nine"),
    (3, f"Été CHAUD, {NUMBER_WORDS}; été chaud"),
    (4, None),
    (5, ""),
    (None, "a secret"),
    (None, "a secret"),
]


def benchmark(spark, items):
    return table(spark, "item_id long, text string", items)


def test_report_contains_word_counts_spans_and_matched_items(spark):
    docs = documents(spark, DOCS, "doc words spans n_words item_ids")
    assert collect_sorted_rows(
        contamination_report(docs, benchmark(spark, BENCHMARK_ITEMS))
    ) == [
        (1, 13, 10, [(1, 11)], [1]),
        (2, 9, 0, [], []),
        (3, 15, 13, [(0, 13)], [1, 2]),
        (4, 0, 0, [], []),
        (5, 0, 0, [], []),
        (None, 2, 1, [(1, 2)], []),
        (None, 2, 1, [(1, 2)], []),
    ]


def test_removes_contaminated_spans_or_documents(spark):
    docs = documents(spark, DOCS, "row spans start")
    items = benchmark(spark, BENCHMARK_ITEMS)
    redacted = remove_contaminated_spans(docs, items)
    filtered = drop_contaminated(docs, items)
    assert redacted.dtypes == filtered.dtypes == docs.dtypes
    assert dict(collect_sorted_rows(redacted.select("doc_id", "text"))) == {
        **dict(DOCS),
        1: "Say: Then stop.",
        3: "été chaud",
        None: "a ",
    }
    assert collect_sorted_rows(filtered.select("doc_id", "spans")) == [
        (2, "extra"),
        (4, "extra"),
        (5, "extra"),
    ]


def test_chunked_benchmark_broadcast_matches_brute_force(spark, as_if_large):
    rng = random.Random(2)
    items = [(i, rng.choices("abcde", k=rng.randrange(2, 9))) for i in range(12)]
    docs = [(i, rng.choices("abcde", k=rng.randrange(30))) for i in range(60)]
    docs.append((99, rng.choices("abcde", k=100_000)))

    expected = []
    for doc_id, words in docs:
        positions, matched_items = set(), set()
        for item_id, item in items:
            size = min(len(item), 4)
            ngrams = [
                item[start : start + size] for start in range(len(item) - size + 1)
            ]
            for start in range(len(words)):
                if words[start : start + size] in ngrams:
                    positions.update(range(start, start + size))
                    matched_items.add(item_id)
        expected += (
            [(doc_id, sorted(positions), sorted(matched_items))] if positions else []
        )

    contaminated = find_contamination(
        documents(spark, [(i, " ".join(words)) for i, words in docs]),
        benchmark(spark, [(i, " ".join(words)) for i, words in items]),
        window_words=4,
        broadcast_bytes=1500,
    )
    actual = [
        (doc[0], [pos for start, end in spans for pos in range(start, end)], item_ids)
        for doc, spans, item_ids in collect_sorted_rows(contaminated)
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_distinguishes_items_with_shared_prefix_including_at_end_of_text(spark):
    items = benchmark(
        spark, [(1, "a b c"), (2, "a b c d"), (3, "a b c d e f"), (4, "ab c d")]
    )
    docs = documents(
        spark, [(1, "x a b c d"), (2, "a b c d e x"), (3, "a b"), (4, "a bc d")]
    )
    assert collect_sorted_rows(contamination_report(docs, items)) == [
        (1, 5, 4, [(1, 5)], [1, 2]),
        (2, 6, 4, [(0, 4)], [1, 2]),
        (3, 2, 0, [], []),
        (4, 3, 0, [], []),
    ]


def test_hash_collisions_do_not_cause_false_positives(spark, monkeypatch):
    docs = documents(spark, DOCS)
    items = benchmark(spark, BENCHMARK_ITEMS)
    expected = collect_sorted_rows(contamination_report(docs, items))
    monkeypatch.setattr(F, "xxhash64", lambda *columns: F.pmod(F.hash(*columns), 2))
    assert collect_sorted_rows(contamination_report(docs, items)) == expected


def test_drops_every_document_containing_a_high_frequency_ngram(spark, as_if_large):
    docs = documents(
        spark, [(i, f"text {i}" + " secret" * (i % 3 == 0)) for i in range(900)]
    )
    filtered = drop_contaminated(docs, benchmark(spark, BENCHMARK_ITEMS))
    assert {row.doc_id for row in filtered.collect()} == {
        i for i in range(900) if i % 3
    }


def test_empty_benchmark_keeps_all_documents(spark):
    docs = documents(spark, DOCS)
    assert collect_sorted_rows(
        drop_contaminated(docs, benchmark(spark, []))
    ) == collect_sorted_rows(docs)
