"""Integration tests that run the queries on complete corpus directories."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.comparison import assert_same_table, run_sql
from tests.llm.corpus import physical_plan
from threadtally.llm import queries

QUERIES_WITH_SQL = [
    queries.nearest_embeddings,
    queries.benchmark_overlap,
    queries.archived_pages,
    queries.near_duplicates,
]
QUERIES_WITHOUT_SQL = [
    queries.url_verdicts,
    queries.toxicity_scores,
    queries.quality_sample,
    queries.piece_encodings,
    queries.chat_perspectives,
    queries.deduplicated_lines,
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, sample_dir, query):
    expected = run_sql(sample_dir, queries.sql_text(query.__name__))
    assert_same_table(query(spark, sample_dir).toArrow(), expected)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL)
def test_empty_input_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(
    "query",
    [queries.chat_perspectives, queries.deduplicated_lines, queries.benchmark_overlap],
)
def test_native_query_has_no_python_udfs_or_cross_joins(
    spark, sample_dir, query, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(physical_plan(query(spark, sample_dir)))
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )


def test_blocks_spam_hosts_by_keyword(spark, large_dir):
    rows_without_rule = (
        queries.url_verdicts(spark, large_dir).where("rule IS NULL").collect()
    )
    is_spam = re.compile("casino|pills|bets|adult|spam|ads").search
    assert {(bool(is_spam(row.host)), row.verdict) for row in rows_without_rule} == {
        (True, "block"),
        (False, "allow"),
    }
