"""Evaluate models on held-out data and check for data leakage past the training cutoff."""

from collections import Counter, defaultdict
from datetime import UTC, date, datetime

import numpy as np
import pandas as pd
import pytest

from tests.builders import make_df, post, reply, rows_of, write_export
from tests.comparison import assert_same_table, run_sql, sql_rows
from threadtally.operators.activity import parse_month_labels
from threadtally.operators.models.forecast import forecast_activity
from threadtally.plans import predictions
from threadtally.plans.catalog import load_sql
from threadtally.schemas import COUNTS_SCHEMA

ACTIVITY = f"({load_sql('dated_activity')})"


@pytest.fixture(params=["large_dir", "unruly_dir"])
def data_dir(request):
    if request.param == "unruly_dir":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


@pytest.fixture
def has_signal(data_dir, large_dir):
    """Return whether the dataset has a learnable signal; ``unruly_dir`` is random."""
    return data_dir == large_dir


def join_with_expected(result, data_dir, sql):
    """Join the result to the ground truth from ``sql``, asserting that shared columns match."""
    actual = result.toArrow()
    expected = run_sql(data_dir, sql)
    common_columns = [
        name for name in actual.column_names if name in expected.column_names
    ]
    assert_same_table(actual.select(common_columns), expected.select(common_columns))
    return actual.to_pandas().merge(expected.to_pandas())


def area_under_curve(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def write_truncated_copy(data_dir, output_dir, cutoff, tables=("posts", "replies")):
    """Copy the stored tables in reverse row order, filtering ``tables`` to before ``cutoff``."""
    rows = {}
    for name in ("users", "posts", "replies"):
        condition = (
            f"posted < TIMESTAMPTZ '{cutoff} 00:00:00+00'" if name in tables else "true"
        )
        rows[name] = run_sql(data_dir, f"FROM {name} WHERE {condition}").to_pylist()[
            ::-1
        ]
    return write_export(output_dir, **rows)


def test_forecast_beats_last_month_baseline(spark, data_dir, has_signal):
    expected_sql = f"""
        WITH counts AS ({load_sql("monthly_counts")})
        SELECT username, month, last_count, coalesce(count, 0) AS actual
        FROM (SELECT username, unnest(['2024-04', '2024-05', '2024-06']) AS month,
                     max(if(counts.month = '2024-03', count, 0)) AS last_count
              FROM counts WHERE counts.month < '2024-04' GROUP BY username)
        LEFT JOIN counts USING (username, month)"""
    rows = join_with_expected(
        predictions.forecast_monthly_activity(spark, data_dir), data_dir, expected_sql
    )
    assert rows.forecast.between(0, 1e6).all()
    if has_signal:
        errors = [
            np.linalg.norm(pred - rows.actual)
            for pred in (rows.forecast, rows.last_count)
        ]
        assert errors[0] < 0.9 * errors[1]


def test_forecast_preserves_level_of_constant_series(spark):
    months = pd.period_range("2019-01", "2024-03", freq="M").astype(str)
    counts = parse_month_labels(
        make_df(spark, [(m, "steady", 100) for m in months], COUNTS_SCHEMA)
    )
    forecast = rows_of(
        forecast_activity(counts, date(2024, 4, 1), horizon=1), "forecast"
    )
    assert forecast == [(pytest.approx(100, abs=1),)]


def test_forecast_captures_yearly_seasonality(spark):
    def expected(month):
        return round(100_000 * np.exp(0.3 * np.cos(month.month * np.pi / 6)))

    *history, april, may, june = pd.period_range("2019-01", "2024-06", freq="M")
    rows = [
        ("2018-06", "stray", 1),
        *((str(month), "bot", expected(month)) for month in history),
    ]
    result = forecast_activity(
        parse_month_labels(make_df(spark, rows, COUNTS_SCHEMA)), date(2024, 4, 1)
    )
    forecast = dict(rows_of(result.where("username = 'bot'"), "month", "forecast"))
    assert forecast == pytest.approx(
        {str(m): expected(m) for m in (april, may, june)}, rel=0.01
    )


def test_seasonality_is_not_extrapolated_to_unobserved_months(spark):
    years = range(2005, 2025)
    rows = [
        (f"{year}-0{month}", "rare", 300 ** (month - 1))
        for year in years
        for month in (1, 2)
    ]
    result = forecast_activity(
        parse_month_labels(make_df(spark, rows, COUNTS_SCHEMA)), date(2024, 4, 1)
    )
    assert max(rows_of(result, "forecast")) < (300,)


def test_lapse_model_ranks_lapsed_users_higher(spark, data_dir, has_signal):
    expected_sql = f"""
        SELECT actor_id, count(*) FILTER (month < '2024-04') AS n_recent,
               max(posted) FILTER (month < '2024-04') AS last_posted,
               max(month) < '2024-04' AS lapsed
        FROM {ACTIVITY} WHERE month BETWEEN '2024-01' AND '2024-06'
        GROUP BY actor_id HAVING n_recent > 0"""
    rows = join_with_expected(
        predictions.predict_user_lapse(spark, data_dir), data_dir, expected_sql
    )
    assert rows.p_lapse.between(0, 1).all()
    assert not has_signal or area_under_curve(rows.lapsed, rows.p_lapse) > 0.7


def test_reply_model_ranks_answered_posts_higher(spark, data_dir, has_signal):
    expected_sql = """
        SELECT post_id, EXISTS (
            FROM replies r WHERE r.post_id = p.post_id AND r.user_id <> p.owner_id
            AND epoch(r.posted) - epoch(p.posted) BETWEEN 0 AND 86400) AS answered
        FROM posts p
        WHERE owner_id IS NOT NULL AND posted >= TIMESTAMPTZ '2024-01-01 00:00:00+00'"""
    rows = join_with_expected(
        predictions.predict_post_reply(spark, data_dir), data_dir, expected_sql
    )
    assert rows.p_answered.between(0, 1).all()
    assert not has_signal or area_under_curve(rows.answered, rows.p_answered) > 0.67


def test_models_pass_backtest_at_earlier_cutoff(spark, large_dir):
    cutoff = datetime(2022, 10, 1, tzinfo=UTC)
    counts = run_sql(large_dir, load_sql("monthly_counts")).to_pandas()
    last_month = counts[counts.month == "2022-09"].drop(columns="month")
    rows = predictions.forecast_monthly_activity(spark, large_dir, cutoff).toPandas()
    rows = rows[["username", "month", "forecast"]].merge(counts, how="left")
    rows = rows.merge(
        last_month, "left", on="username", suffixes=("", "_before")
    ).fillna(0)
    errors = [
        np.linalg.norm(rows[column] - rows["count"])
        for column in ("forecast", "count_before")
    ]

    expected_sql = f"""
        SELECT post_id, EXISTS (
            FROM replies r WHERE r.post_id = p.post_id AND r.user_id <> p.owner_id
            AND epoch(r.posted) - epoch(p.posted) BETWEEN 0 AND 86400) AS answered
        FROM posts p WHERE owner_id IS NOT NULL AND posted >= TIMESTAMPTZ '{cutoff}'"""
    posts = join_with_expected(
        predictions.predict_post_reply(spark, large_dir, cutoff),
        large_dir,
        expected_sql,
    )
    auc = area_under_curve(posts.answered, posts.p_answered)
    assert errors[0] < errors[1] and auc > 0.62


def test_hourly_activity_clusters_have_low_within_cluster_variance(
    spark, data_dir, has_signal
):
    expected_sql = f"""
        SELECT actor_id, len(hours) AS n_activities,
               [len([h FOR h IN hours IF h = hour]) / len(hours) FOR hour IN range(24)] AS shares,
               (list_position(shares, list_max(shares)) - 1)::INT AS peak_hour
        FROM (SELECT actor_id, list(hour(utc)) AS hours FROM {ACTIVITY} GROUP BY actor_id)
        WHERE n_activities >= 20"""
    rows = join_with_expected(
        predictions.cluster_daily_rhythms(spark, data_dir), data_dir, expected_sql
    )
    assert set(rows.cluster) <= {0, 1, 2, 3}

    def sum_of_squares(shares):
        return np.stack(shares).var(axis=0).sum() * len(shares)

    inertia = sum(sum_of_squares(group.shares) for _, group in rows.groupby("cluster"))
    assert not has_signal or inertia < 0.65 * sum_of_squares(rows.shares)


def test_recommendations_are_complete_and_beat_popularity_baseline(
    spark, data_dir, has_signal
):
    pairs_sql = """
        SELECT DISTINCT r.user_id, owner_id, r.posted < TIMESTAMPTZ '2023-07-01 00:00:00+00'
        FROM replies r JOIN posts USING (post_id)
        WHERE r.user_id <> owner_id AND r.posted IS NOT NULL"""
    history = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(list)
    for replier, owner, is_history in sql_rows(data_dir, pairs_sql):
        (history if is_history else holdout)[replier].add(owner)
    for replier, rank, owner in sorted(
        rows_of(predictions.recommend_authors(spark, data_dir))
    ):
        recommended[replier].append(owner)
        assert rank == len(recommended[replier])
    assert recommended.keys() <= history.keys()

    audience_sizes = Counter(owner for owners in history.values() for owner in owners)
    popular_owners = sorted(
        audience_sizes, key=lambda owner: (-audience_sizes[owner], owner)
    )
    hits = baseline_hits = 0
    for replier, owners in history.items():
        candidates = [
            owner
            for owner in popular_owners
            if owner != replier and owner not in owners
        ]
        valid_recommendations = set(recommended[replier]).intersection(candidates)
        assert (
            len(valid_recommendations)
            == len(recommended[replier])
            == min(10, len(candidates))
        )
        hits += len(holdout[replier] & valid_recommendations)
        baseline_hits += len(holdout[replier].intersection(candidates[:10]))
    assert not has_signal or hits > 1.3 * baseline_hits


def test_recommends_remaining_authors_when_user_replied_to_almost_all(spark, tmp_path):
    posts = [post(owner, owner, "2023-01-01") for owner in range(10, 2_513)]
    replies = [
        reply(n, n, 1 if n < 2_510 else 2, "2023-01-02") for n in range(10, 2_513)
    ]
    data_dir = write_export(tmp_path, posts=posts, replies=replies)
    result = predictions.recommend_authors(spark, data_dir).where("user_id = 1")
    assert sorted(rows_of(result, "rank", "owner_id")) == [
        (1, 2510),
        (2, 2511),
        (3, 2512),
    ]


@pytest.mark.parametrize(
    ("query", "day", "tables"),
    [
        (predictions.forecast_monthly_activity, "2024-04-01", ("posts", "replies")),
        (predictions.predict_user_lapse, "2024-04-01", ("posts", "replies")),
        (predictions.predict_post_reply, "2024-01-01", ("replies",)),
        (predictions.recommend_authors, "2023-07-01", ("replies",)),
        (predictions.cluster_daily_rhythms, None, ()),
    ],
)
def test_predictions_are_independent_of_future_rows_and_row_order(
    spark, request, sample_dir, tmp_path, query, day, tables
):
    expected = sorted(rows_of(query(spark, sample_dir).drop("answered")))
    request.getfixturevalue("as_if_large")
    actual = query(spark, write_truncated_copy(sample_dir, tmp_path, day, tables))
    assert sorted(rows_of(actual.drop("answered"))) == expected
