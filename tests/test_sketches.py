"""Compare approximate aggregations and samples against exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tests.builders import rows_of
from tests.comparison import assert_same_table, run_sql, sql_rows
from threadtally.jobs.maintain import sample_archive
from threadtally.operators import sketches, threads
from threadtally.plans import archive, conversations, engagement
from threadtally.plans.catalog import load_sql
from threadtally.schemas import ENTITIES
from threadtally.sources.archive import load_table, load_tables

ACTIVITY_SQL = f"({load_sql('dated_activity')})"


@pytest.fixture(params=["large_dir", "unruly_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_estimates_close(actual, expected):
    """Assert that rows match, allowing the last column to differ by the larger of 5% and 2."""
    assert [row[:-1] for row in sorted(actual)] == [row[:-1] for row in expected]
    for actual_row, expected_row in zip(sorted(actual), expected):
        assert abs(actual_row[-1] - expected_row[-1]) <= max(2, 0.05 * expected_row[-1])


def test_approx_active_users(spark, data_dir):
    expected_sql = f"""
        SELECT period, count(*), count(DISTINCT actor_id)
        FROM (SELECT actor_id, unnest([month, month[:4], 'all']) AS period FROM {ACTIVITY_SQL})
        GROUP BY period"""
    actual = engagement.approx_active_users(spark, data_dir)
    assert_estimates_close(rows_of(actual), sql_rows(data_dir, expected_sql))


def test_sketch_size_is_bounded_for_one_million_users(spark):
    activity = spark.range(10**6).selectExpr("id AS actor_id", "24289 AS month_no")
    monthly_sketches = sketches.build_monthly_actor_sketches(activity)
    assert len(monthly_sketches.first().actors) < 17_000
    expected = [(period, 10**6, 10**6) for period in ("2024", "2024-02", "all")]
    assert_estimates_close(
        rows_of(sketches.estimate_active_users(monthly_sketches)), expected
    )


def test_approx_audience_per_author(spark, data_dir):
    expected_sql = f"""
        SELECT owner_id, sum(n_replies)::BIGINT, count(*)
        FROM ({load_sql("reply_edges")}) GROUP BY owner_id"""
    actual = conversations.approx_audience_per_author(spark, data_dir)
    assert_estimates_close(rows_of(actual), sql_rows(data_dir, expected_sql))


def test_approx_reply_delay_quantiles(spark, data_dir):
    expected_sql = """
        SELECT period, list(delay ORDER BY delay)
        FROM (SELECT unnest([strftime(r.posted AT TIME ZONE 'UTC', '%Y-%m'), 'all']) AS period,
                     (epoch_us(r.posted) - epoch_us(p.posted)) // 1000000 AS delay
              FROM replies r JOIN posts p USING (post_id) WHERE r.posted >= p.posted)
        GROUP BY period"""
    delays = dict(sql_rows(data_dir, expected_sql))
    actual = rows_of(conversations.approx_reply_delay_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in actual) == [
        (name, len(delays[name])) for name in delays
    ]
    for period, size, *estimates in actual:
        for quantile, estimate in zip([0.5, 0.9, 0.99], estimates):
            assert estimate in delays[period]
            assert (
                bisect_left(delays[period], estimate) <= (quantile + 0.005) * size + 1
            )
            assert (
                bisect_right(delays[period], estimate) >= (quantile - 0.005) * size - 1
            )


def test_approx_heavy_hitters(spark, data_dir):
    expected_sql = f"""
        SELECT year(utc), actor_id, count(*), (sum(count(*)) OVER (PARTITION BY year(utc)))::BIGINT
        FROM {ACTIVITY_SQL} GROUP BY year(utc), actor_id"""
    actual = {
        row[:2]: row[2:]
        for row in rows_of(engagement.approx_heavy_actors(spark, data_dir))
    }
    for year, actor, count, total in sql_rows(data_dir, expected_sql):
        if (year, actor) in actual:
            assert count >= 0.005 * total
            assert actual.pop((year, actor)) == (
                pytest.approx(count, abs=0.0025 * total),
                total,
            )
        else:
            assert count < 0.01 * total
    assert not actual


def test_finds_heavy_hitters_when_cardinality_far_exceeds_sketch_capacity(spark):
    actor_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS actor_id"
    activity = spark.range(10**6).selectExpr(
        actor_expr, "timestamp_seconds(1709208000) AS posted"
    )
    expected = [(2024, -1, pytest.approx(10_000, abs=1_000), 10**6)]
    assert rows_of(sketches.find_heavy_hitters(activity)) == expected


def test_sampled_archive_contains_complete_threads_and_their_authors(
    spark, data_dir, tmp_path
):
    sample = sample_archive(spark, data_dir, str(tmp_path))
    sampled_ids = sorted(post_id for (post_id,) in rows_of(sample.posts, "post_id"))
    [(n_posts,)] = sql_rows(data_dir, "SELECT count(*) FROM posts")
    assert abs(len(sampled_ids) - n_posts / 10) <= 1.5 * n_posts**0.5

    is_sampled = f"post_id IN (FROM unnest({sampled_ids}))"
    posts_sql = f"FROM posts WHERE {is_sampled}"
    replies_sql = f"FROM replies WHERE {is_sampled}"
    users_sql = f"FROM users WHERE id IN (SELECT owner_id {posts_sql} UNION SELECT user_id {replies_sql})"
    for entity, sql in zip(ENTITIES, (users_sql, posts_sql, replies_sql)):
        written = load_table(spark, str(tmp_path), entity)
        assert_same_table(written.toArrow(), run_sql(data_dir, sql))

    summary_sql = f"""
        SELECT post_id, owner_id, display_name AS username,
               (SELECT count(*) FROM replies r WHERE r.post_id = p.post_id) AS n_replies
        FROM ({posts_sql}) p LEFT JOIN users ON id = owner_id"""
    assert_same_table(
        archive.sample_threads(spark, data_dir).toArrow(),
        run_sql(data_dir, summary_sql),
    )


def test_post_sampling_is_independent_of_other_rows(spark, sample_dir):
    tables = load_tables(spark, sample_dir)
    is_english = F.col("lang") == "en"
    filtered_tables = tables._replace(
        posts=tables.posts.where(is_english).repartition(3)
    )
    assert_same_table(
        threads.sample_threads(filtered_tables).posts.toArrow(),
        threads.sample_threads(tables).posts.where(is_english).toArrow(),
    )
