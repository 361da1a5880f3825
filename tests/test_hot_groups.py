"""Skewed groups are split across tasks, and results match the standard Spark operations."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparison import assert_same_table
from threadtally.operators import ordered, skew

pytestmark = pytest.mark.usefixtures("as_if_large")

N_ROWS = 6_000


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame: half of the rows have key 7 and a sixth have a null key."""
    return spark.range(0, N_ROWS, 1, 4).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 3 > 0 THEN id % 500 END AS key",
        "CASE WHEN id NOT BETWEEN 1000 AND 5000 THEN hash(id) END AS value",
    )


def max_partition_size(df):
    return max(size for _, size in df.groupBy(F.spark_partition_id()).count().collect())


@pytest.mark.parametrize("by", [[], ["key"]])
@pytest.mark.parametrize("include_current", [True, False])
def test_running_aggregates_match_window_functions(rows, by, include_current):
    aggs = dict(
        a=ordered.total("value"),
        b=ordered.running_min("value"),
        c=ordered.running_max("value"),
    )
    partitioned = ordered.range_partition(rows, F.desc("id"), by=by)
    result = (
        partitioned.running(**aggs)
        if include_current
        else partitioned.preceding(**aggs)
    )
    window = Window.partitionBy(*by).orderBy(F.desc("id"))
    window = window.rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    expected = rows.withColumns(
        {
            "a": F.coalesce(F.sum("value").over(window), F.lit(0)),
            "b": F.min("value").over(window),
            "c": F.max("value").over(window),
        }
    )
    assert_same_table(result.toArrow(), expected.toArrow())
    assert max_partition_size(result) < N_ROWS / 5


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, rows, how):
    lookup = spark.range(300).selectExpr("id AS key", "-id AS found")
    result = skew.salted_join(rows, lookup, "key", spread_by="id", how=how)
    assert_same_table(result.toArrow(), rows.join(lookup, "key", how).toArrow())


@pytest.mark.parametrize("key", ["7", "NULL"])
def test_hot_key_is_spread_across_partitions(spark, rows, key):
    hot_rows = rows.where(f"key <=> {key}")
    result = skew.salted_join(
        hot_rows, spark.range(300).toDF("key"), "key", spread_by="id", how="left"
    )
    assert max_partition_size(result) < hot_rows.count() / 3


def test_only_keys_above_skew_threshold_are_salted(rows):
    assert list(skew.find_hot_keys(rows, "key")) == [7, None]
    assert skew.find_hot_keys(rows, "id") == {}


def test_keys_are_salted_only_when_lookup_exceeds_broadcast_threshold(
    spark, rows, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "10k")
    assert skew.find_hot_keys(rows, "key", spark.range(300).toDF("key")) == {}
    assert list(skew.find_hot_keys(rows, "key", spark.range(30_000).toDF("key"))) == [
        7,
        None,
    ]


def test_cached_salted_rows_join_correctly_and_unpersist_on_exit(spark, rows):
    lookup = spark.range(300).toDF("key")
    with skew.SaltedRows.of(rows, "key", spread_by="id").pinned() as cached:
        assert_same_table(
            cached.join(lookup).toArrow(), rows.join(lookup, "key").toArrow()
        )
    assert not cached.rows.is_cached
