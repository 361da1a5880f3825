"""Report tests using a small archive whose expected values can be verified by hand."""

from datetime import UTC, date, datetime
from functools import partial

import pytest

from tests.builders import to_log_row, make_df, post, reply, rows_of, user, write_export
from threadtally.jobs.maintain import update_counts
from threadtally.jobs.publish import publish_matrix, publish_report, read_published
from threadtally.operators import activity, matrix, report, trends
from threadtally.operators.frames import union_all
from threadtally.operators.versions import get_latest_rows
from threadtally.schemas import COUNTS_SCHEMA, ENTITIES, Tables
from threadtally.sources.archive import load_tables
from threadtally.sources.export import ExportReader

AS_OF = date(2024, 5, 15)
MATRIX = [
    ("2024-01", 1, 0, 0, 0),
    ("2024-02", 2, 3, 0, 0),
    ("2024-03", 0, 0, 0, 0),
    ("2024-04", 0, 0, 0, 2),
    ("2024-05", 1, 0, 0, 0),
]


@pytest.fixture(scope="module")
def archive_dir(tmp_path_factory):
    names = ["Anna", "Bo", "Bo", "bo", "J.R.", None, "Idle"]
    return write_export(
        tmp_path_factory.mktemp("report"),
        users=[user(user_id, name) for user_id, name in enumerate(names, start=1)],
        posts=[
            post(10, 1, "2024-01-31 23:59:59"),
            post(11, 1, "2024-02-01", user_id=2),
            post(12, 2, "2024-02-29 12:00"),
            post(13, 3, "2024-02-29 12:00"),
            post(14, 99, "2023-11-05"),
            post(15, 4, "2024-04-01"),
            post(16, 5, "2024-07-01"),
            post(17, 6, "2023-12-24"),
        ],
        replies=[
            reply(100, 10, 2, "2024-02-01 00:00:01"),
            reply(101, 10, 1, "2024-05-31"),
            reply(102, 11, 98, "2024-02-02"),
            reply(103, 999, 4, "2024-04-03"),
            reply(700000000000001, 13, 1, "2024-02-29 13:00"),
        ],
        user_versions=[to_log_row(user(3, "Cy"), 1), to_log_row(user(99, "Late"), 2)],
        post_versions=[to_log_row(post(10, 1, "2024-03-01"), 1)],
    )


@pytest.fixture
def counts(spark, archive_dir):
    return activity.monthly_counts(load_tables(spark, archive_dir))


@pytest.mark.parametrize("folder", ["sample_dir", "unruly_dir"])
def test_published_full_matrix_matches_long_format_report(
    spark, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    blocks = publish_matrix(spark, data_dir, str(tmp_path), as_of=AS_OF)
    legend = rows_of(read_published(spark, str(tmp_path / "legend")))
    names = {(block, position): name for block, position, name in legend}
    cells = [
        (month, names[block, position], count)
        for month, block, _, row in rows_of(blocks)
        for position, count in enumerate(row)
    ]
    long_report = report.fill_months(
        activity.monthly_counts(load_tables(spark, data_dir)), AS_OF
    )
    assert cells == sorted(rows_of(long_report))


@pytest.mark.usefixtures("as_if_large")
def test_matrix_is_split_into_column_blocks(counts):
    assert sorted(rows_of(matrix.build_matrix_blocks(counts, AS_OF, width=3))) == [
        block
        for month, *cells in MATRIX
        for block in [
            (month, 0, ["Anna", "Bo", "J.R."], cells[:3]),
            (month, 1, ["bo"], cells[3:]),
        ]
    ]


@pytest.mark.parametrize("n_names", [10, 10_001])
def test_full_matrix_schema_is_independent_of_username_count(spark, tmp_path, n_names):
    user_ids = range(n_names)
    users = [user(n, f"n{n}") for n in user_ids]
    posts = [post(n, n, "2024-05-01") for n in user_ids]
    data_dir = write_export(tmp_path, users=users, posts=posts)
    blocks = publish_matrix(spark, data_dir, str(tmp_path / "output"), as_of=AS_OF)
    assert blocks.columns == ["month", "block", "usernames", "counts"]
    assert sum(sum(cells) for (cells,) in rows_of(blocks, "counts")) == n_names


def test_matrix_for_selected_usernames_is_published_in_order_with_legend(
    spark, archive_dir, tmp_path
):
    publish_matrix(
        spark, archive_dir, str(tmp_path), ["bo", "nobody", "Bo", "bo"], AS_OF
    )
    assert rows_of(read_published(spark, str(tmp_path / "matrix"))) == [
        (month, upper, lower, 0, anna + upper + lower)
        for month, anna, upper, _, lower in MATRIX
    ]
    legend = rows_of(read_published(spark, str(tmp_path / "legend")))
    assert legend == [("series_0", "Bo"), ("series_1", "bo"), ("series_2", "nobody")]


@pytest.mark.usefixtures("as_if_large")
def test_activity_is_stacked_in_username_order(counts):
    february = (
        report.stack_activity(counts, AS_OF).where("month = '2024-02'").drop("month")
    )
    assert sorted(rows_of(february)) == [
        ("Anna", 2, 0, 0, 2, 5),
        ("Bo", 3, 1, 2, 5, 5),
        ("J.R.", 0, 2, 5, 5, 5),
        ("bo", 0, 3, 5, 5, 5),
    ]


def test_publish_overwrites_previous_report_even_with_empty_result(
    spark, archive_dir, tmp_path
):
    report_to_date = publish_report(spark, archive_dir, str(tmp_path))
    assert max(rows_of(report_to_date, "month")) == (f"{datetime.now(UTC):%Y-%m}",)
    for as_of, n_rows in [(AS_OF, 20), (date(2023, 12, 31), 0)]:
        publish_report(spark, archive_dir, str(tmp_path), as_of)
        published = read_published(spark, str(tmp_path))
        assert (published.columns, published.count()) == (
            report_to_date.columns,
            n_rows,
        )


@pytest.mark.parametrize("scale", [1, 10**12])
def test_exactly_three_standard_deviations_is_not_a_spike(spark, scale):
    # Six months of 6 and six of 0 have a mean of 3 and a standard deviation of 3.
    rows = [
        (f"2023-0{n}", name, 6 * scale) for n in range(1, 7) for name in ("tie", "over")
    ]
    rows += [("2024-01", "tie", 12 * scale), ("2024-01", "over", 12 * scale + 1)]
    counts = activity.parse_month_labels(make_df(spark, rows, COUNTS_SCHEMA))
    spikes = trends.detect_activity_spikes(counts, AS_OF)
    assert rows_of(spikes) == [
        ("2024-01", "over", 12 * scale + 1, 3.0 * scale, 3.0 * scale)
    ]


def test_incremental_counts_reflect_renames_new_profiles_and_edits(
    spark, archive_dir, tmp_path
):
    export = ExportReader(spark, archive_dir)
    update = partial(update_counts, export.tables(), export.logs(), str(tmp_path))
    assert sorted(rows_of(update(step=1))) == [
        ("2023-11", "Late", 0, 1),
        ("2024-01", "Anna", 1, 0),
        ("2024-02", "Bo", 3, 2),
        ("2024-02", "Cy", 0, 1),
        ("2024-03", "Anna", 0, 1),
    ]
    with pytest.raises(ValueError, match="step 3 cannot follow"):
        update(step=3)


def test_incremental_counts_match_full_recompute_after_each_step_and_retry(
    spark, unruly_dir, tmp_path
):
    export = ExportReader(spark, unruly_dir)
    stored = export.tables()
    for step, condition in [(1, "seq > 100"), (2, "seq < 200")]:
        updates = Tables(*(log.where(condition) for log in export.logs()))
        for _ in range(step):
            update_counts(stored, updates, str(tmp_path), step)
        merge_inputs = zip(ENTITIES, zip(stored, updates))
        stored = Tables(
            *(get_latest_rows(union_all(dfs), [e.key]) for e, dfs in merge_inputs)
        )
        expected = sorted(
            rows_of(activity.format_month_labels(activity.monthly_counts(stored)))
        )
        assert sorted(rows_of(read_published(spark, str(tmp_path)))) == expected
