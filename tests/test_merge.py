"""Tests for merge efficiency and for consistent results across new and existing archives."""

import pytest

from tests.builders import (
    to_log_row,
    make_df,
    write_landing_files,
    page,
    post,
    reply,
    rows_of,
    thread,
    user,
    write_export,
)
from threadtally.jobs.erase import erase_users
from threadtally.jobs.merge import (
    KINDS,
    LANDED,
    LOGGED,
    STORED,
    Source,
    merge_collections,
)
from threadtally.schemas import REPLY_FEED, USER
from threadtally.sources.archive import Archive
from threadtally.sources.export import ExportReader
from threadtally.sources.landing import Landing
from threadtally.sources.replay import FeedReplayer

MERGED_USERS = [
    (1, "Ann", STORED, 1, False),
    (2, None, LOGGED, 3, False),
    (3, "Cy", LOGGED, 3, True),
    (4, None, LANDED, 2, True),
]


@pytest.fixture
def sources(tmp_path):
    users = [user(1, "Ann"), user(2, None), user(3, "Cy"), user(4, "")]
    export_dir = write_export(
        tmp_path / "export", users=users, posts=[post(10, 7, "2024-01-01")]
    )
    fetched_users = [user(2, None), user(3, "Cy", gender=1), user(4, None)]
    logged_users = [user(2, "replaced"), user(2, None), user(3, "Cy")]
    landing_dir = write_landing_files(
        tmp_path / "landing",
        timeline_responses=[
            page(900, [post(10, 1, "2024-01-01")], fetched_users),
            {"seq": 901},
        ],
        user_versions=[to_log_row(row, seq) for seq, row in enumerate(logged_users)],
    )
    return list(map(Source, KINDS, [export_dir, landing_dir, landing_dir]))


def collect_user_rows(users):
    return sorted(
        rows_of(users, "id", "display_name", "source", "n_sources", "conflict")
    )


def test_new_archive_is_deduplicated_and_reads_without_shuffle(
    spark, sources, tmp_path, as_if_large
):
    merged = merge_collections(spark, sources, str(tmp_path / "archive"))
    archive = Archive(spark, str(tmp_path / "archive"))
    assert collect_user_rows(merged.users) == MERGED_USERS
    assert rows_of(archive.rejects.read(), "seq", "source_no") == [(901, 1)]
    assert archive.read().users.columns == [*USER.fields, "seq", "pos"]
    assert archive.table(USER).written_rows().count() == len(MERGED_USERS)
    for df in merged:
        assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()


def test_merge_into_existing_archive_preserves_rows_and_is_idempotent(
    spark, sources, tmp_path
):
    archive_dir = str(tmp_path / "archive")
    earlier_dir = write_export(
        tmp_path / "earlier", users=[user(1, "old"), user(5, "Eve")]
    )
    initial = merge_collections(spark, [Source(STORED, earlier_dir)], archive_dir).users
    for _ in range(2):
        merged = merge_collections(spark, sources, archive_dir).users
        assert collect_user_rows(merged) == [
            *MERGED_USERS,
            (5, "Eve", STORED, 0, False),
        ]
        assert merged.dtypes == initial.dtypes
        assert Archive(spark, archive_dir).table(USER).version() == 2


def test_key_is_erased_when_superseded_row_belongs_to_erased_user(
    spark, sources, tmp_path
):
    earlier_dir = write_export(tmp_path / "earlier", users=[user(7, "Gus")])
    erase_users(
        make_df(spark, [(7,)], "id bigint"), earlier_dir, str(tmp_path / "archive")
    )
    merged = merge_collections(spark, sources, str(tmp_path / "archive"))
    assert collect_user_rows(merged.users) == MERGED_USERS
    assert rows_of(merged.posts) == []


def test_export_with_duplicate_rows_counts_as_one_source(spark, tmp_path):
    export_dir = write_export(tmp_path / "export", users=[user(1, "Ann")] * 2)
    merged = merge_collections(
        spark, [Source(STORED, export_dir)], str(tmp_path / "archive")
    )
    assert collect_user_rows(merged.users) == [(1, "Ann", STORED, 1, False)]


def test_replayed_responses_are_compressed_and_unchanged(spark, tmp_path):
    threads = [thread(n, [reply(n, 10, 1, "2024-01-02")]) for n in range(2_000)]
    export = ExportReader(
        spark, write_export(tmp_path / "export", reply_responses=threads)
    )
    landing = Landing(spark, FeedReplayer(export, [REPLY_FEED]).deliver_all())
    replayed = landing.feed(REPLY_FEED).drop("line")
    assert sorted(rows_of(replayed)) == sorted(rows_of(export.feed(REPLY_FEED)))
    assert landing.root.size() < sum(len(row["body"]) for row in threads) / 2
    assert len(replayed.inputFiles()) >= min(4, spark.sparkContext.defaultParallelism)
