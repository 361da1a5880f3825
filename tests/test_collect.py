"""Test the batch jobs that load a landing directory into an archive."""

from pathlib import Path

import pytest

from tests.builders import (
    write_landing_files,
    page,
    post,
    reply,
    rows_of,
    thread,
    user,
    write_export,
)
from tests.comparison import assert_matches_sql, assert_same_table, run_sql
from threadtally.jobs.collect import collect_archive, refresh_archive, resume_backfill
from threadtally.jobs.maintain import superseded_paths
from threadtally.operators.listing import list_rows
from threadtally.plans.catalog import load_sql
from threadtally.schemas import ENTITIES, FEEDS, SOURCE_COLUMN
from threadtally.sources.archive import Archive, load_tables
from threadtally.sources.export import ExportReader
from threadtally.sources.replay import FeedReplayer

STORED_ROWS = {
    ("users", 1, "Ann"),
    ("posts", 13, "stored"),
    ("posts", 15, "stored"),
    ("replies", 99, None),
}
BACKFILLED_ROWS = {
    ("users", 1, "Anna"),
    ("posts", 10, "older"),
    ("posts", 12, "tied"),
    ("replies", 100, "to older"),
}


@pytest.fixture
def archive_dir(tmp_path):
    return write_export(
        tmp_path / "archive",
        users=[user(1, "Ann", avatar="a1")],
        posts=[
            post(13, 1, "2024-02-29 12:00", content="stored"),
            post(15, 1, "2024-04-01", content="stored"),
        ],
        replies=[reply(99, 15, 1, None)],
    )


@pytest.fixture
def landing_dir(tmp_path):
    newer_posts = [
        post(16, 2, "2024-07-01", content="newer"),
        post(15, 1, "2024-04-01", content="stored"),
    ]
    older_posts = [
        post(12, 1, "2024-02-29 12:00", content="tied"),
        post(10, 1, "2024-01-31", content="older"),
    ]
    invalid_reply = reply(102, 16, 1, posted=None)
    return write_landing_files(
        tmp_path / "landing",
        timeline_responses=[
            page(1, newer_posts, [user(2, "Bo")]),
            page(2, older_posts, [user(1, "Anna")]),
            {"seq": 3, "body": "<html>"},
        ],
        reply_responses=[
            thread(4, [reply(100, 10, 2, "2024-02-01", content="to older")]),
            thread(
                5, [reply(101, 16, 1, "2024-07-02", content="to newer"), invalid_reply]
            ),
        ],
    )


def collect_texts(tables):
    return set(rows_of(list_rows(tables), "table_name", "id", "text"))


def list_files(directory):
    return sorted(path for path in Path(directory).rglob("*") if path.is_file())


def test_collect_stores_all_schema_columns_and_rejected_records(
    spark, unruly_dir, tmp_path
):
    landing_dir = FeedReplayer(ExportReader(spark, unruly_dir), FEEDS).deliver_all()
    collect_archive(spark, landing_dir, str(tmp_path))
    archive = Archive(spark, str(tmp_path))
    scans = ["scan_users", "scan_timeline", "scan_replies"]
    for entity, df, scan in zip(ENTITIES, archive.read(), scans):
        latest_sql = f"""
            SELECT DISTINCT ON ({entity.key}) * EXCLUDE (seq, pos), seq, pos
            FROM ({load_sql(scan)}) ORDER BY seq DESC, pos DESC"""
        assert_same_table(df.toArrow(), run_sql(unruly_dir, latest_sql))
    assert_matches_sql(
        archive.rejects.read().drop("line", SOURCE_COLUMN), "reject_records", unruly_dir
    )


def test_collect_rerun_leaves_files_unchanged(spark, landing_dir, tmp_path):
    output_dir = str(tmp_path / "new")
    status = collect_archive(spark, landing_dir, output_dir)
    assert (status.n_users, status.n_posts, status.n_replies) == (2, 4, 2)
    assert (status.cursor_text, status.before_id) == ("2024-01-31T00:00:00", 10)

    files = list_files(output_dir)
    assert collect_archive(spark, landing_dir, output_dir) == status
    assert list_files(output_dir) == files


def test_collect_creates_empty_tables_when_no_records_are_valid(spark, tmp_path):
    landing_dir = write_landing_files(
        tmp_path / "landing", reply_responses=[{"seq": 1, "body": ""}]
    )
    # Simulate three truncated lines left by interrupted fetchers.
    (tmp_path / "landing/reply_responses/cut").write_text('{"se\n{"bo')
    (tmp_path / "landing/reply_responses/also_cut").write_text('{"se')
    for _ in range(2):
        collect_archive(spark, landing_dir, str(tmp_path / "new"))
    archive = Archive(spark, str(tmp_path / "new"))
    for entity in ENTITIES:
        df = spark.read.parquet(*archive.table(entity).paths())
        assert (df.columns, df.count()) == (
            [*entity.fields, "seq", "pos", SOURCE_COLUMN],
            0,
        )
    assert rows_of(archive.rejects.read(), "reason") == [("bad_response",)] * 4


def test_backfill_loads_only_records_before_oldest_post(
    spark, landing_dir, archive_dir
):
    written = resume_backfill(spark, landing_dir, archive_dir)
    assert collect_texts(written) == BACKFILLED_ROWS
    assert rows_of(list_rows(written, "was_stored").where("was_stored"), "text") == [
        ("Anna",)
    ]
    assert collect_texts(load_tables(spark, archive_dir)) == (
        STORED_ROWS | BACKFILLED_ROWS
    ) - {("users", 1, "Ann")}

    files = list_files(archive_dir)
    assert collect_texts(resume_backfill(spark, landing_dir, archive_dir)) == set()
    assert list_files(archive_dir) == files


@pytest.mark.parametrize("table", ["users", "replies", "posts"])
def test_interrupted_backfill_resumes_without_data_loss(
    spark, landing_dir, archive_dir, crash_at, table
):
    with crash_at(table):
        resume_backfill(spark, landing_dir, archive_dir)
    resume_backfill(spark, landing_dir, archive_dir)
    assert collect_texts(load_tables(spark, archive_dir)) == (
        STORED_ROWS | BACKFILLED_ROWS
    ) - {("users", 1, "Ann")}
    assert Archive(spark, archive_dir).rejects.read().count() == 2


def test_interrupted_refresh_preserves_stored_rows_and_completes_on_rerun(
    spark, landing_dir, archive_dir, crash_at
):
    with crash_at("replies"):
        refresh_archive(spark, landing_dir, archive_dir)
    keys = {row[:2] for row in collect_texts(load_tables(spark, archive_dir))}
    assert keys >= {row[:2] for row in STORED_ROWS}

    newer_rows = {
        ("users", 2, "Bo"),
        ("posts", 16, "newer"),
        ("replies", 101, "to newer"),
    }
    merged = refresh_archive(spark, landing_dir, archive_dir)
    assert collect_texts(merged) == (STORED_ROWS | BACKFILLED_ROWS | newer_rows) - {
        ("users", 1, "Ann")
    }

    rerun_df = list_rows(refresh_archive(spark, landing_dir, archive_dir), "change")
    assert set(rows_of(rerun_df, "change")) == {("unchanged",)}


def test_overlay_archive_does_not_modify_base_export(
    spark, landing_dir, archive_dir, tmp_path
):
    files = list_files(archive_dir)
    overlay_dir = str(tmp_path / "overlay")
    Archive.create(spark, overlay_dir, base=archive_dir)
    resume_backfill(spark, landing_dir, overlay_dir)
    Archive.create(spark, overlay_dir, base=archive_dir).create_views()
    assert (
        spark.sql("SELECT count(*) FROM posts JOIN users ON id = owner_id").first()[0]
        == 4
    )
    assert list_files(archive_dir) == files
    assert (
        superseded_paths(spark, overlay_dir)
        == superseded_paths(spark, archive_dir)
        == []
    )
    with pytest.raises(ValueError, match="not created on"):
        Archive.create(spark, overlay_dir, base=landing_dir)


def test_invalid_directory_raises_instead_of_reading_as_empty(
    spark, landing_dir, tmp_path
):
    with pytest.raises(FileNotFoundError, match="no archive"):
        resume_backfill(spark, landing_dir, str(tmp_path / "nowhere"))
    with pytest.raises(FileNotFoundError, match="no archive"):
        load_tables(spark, landing_dir)
    with pytest.raises(FileNotFoundError, match="no landing folder"):
        collect_archive(spark, str(tmp_path / "nowhere"), str(tmp_path / "new"))
