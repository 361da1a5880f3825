"""Test that erasure removes users from archive rows and files, and no later write restores them."""

from pathlib import Path

import pyarrow.parquet as pq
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
from threadtally.cli import main
from threadtally.jobs.collect import refresh_archive
from threadtally.jobs.erase import erase_users
from threadtally.jobs.maintain import import_table
from threadtally.operators import skew
from threadtally.operators.listing import list_user_references
from threadtally.operators.versions import with_posted_timestamp
from threadtally.schemas import POST, REPLY, USER
from threadtally.sources.archive import Archive, load_tables
from threadtally.sources.export import ExportReader
from threadtally.streaming.ingest import ingest_stream
from threadtally.streaming.progress import read_progress

DAY = "2024-03-01"
# All users and texts are synthetic. User 1 is erased, and "private" marks the text to be removed.
REMAINING_ROWS = [
    ("posts", 11, 2, None, "to a friend"),
    ("posts", 12, None, 2, "anonymous"),
    ("replies", 21, 2, None, "an answer"),
    ("users", 2, 2, None, "Bo"),
]


@pytest.fixture
def stored(tmp_path):
    return write_export(
        tmp_path / "stored",
        users=[user(1, "private name"), user(2, "Bo")],
        posts=[
            post(10, 1, DAY, content="private post"),
            post(11, 2, DAY, user_id=1, content="to a friend"),
            post(12, None, DAY, user_id=2, content="anonymous"),
        ],
        replies=[
            reply(20, 11, 1, DAY, content="private reply"),
            reply(21, 10, 2, DAY, content="an answer"),
        ],
    )


def people(spark, *user_ids):
    return make_df(spark, [(user_id,) for user_id in user_ids], "id bigint")


def log(archive, entity, *versions):
    df = with_posted_timestamp(make_df(archive.spark, versions, entity.log_schema))
    archive.upsert(entity, df, source="logs")


def content(archive):
    return sorted(rows_of(list_user_references(archive.read())))


def read_all_files_as_text(archive):
    files = Path(archive.root.path).rglob("*.parquet")
    return str([pq.read_table(file).to_pylist() for file in files])


def test_erase_removes_superseded_versions_and_preserves_version_order(
    spark, stored, tmp_path
):
    old_archive = Archive.create(spark, f"{tmp_path}/old", base=stored)
    reassigned_post = post(10, 2, DAY, content="private post")
    log(old_archive, POST, to_log_row(reassigned_post, 5))
    log(old_archive, USER, to_log_row(user(2, "Bo"), 5))
    rows_before = content(old_archive)

    new_archive = erase_users(
        people(spark, 1, 1, None, 99), old_archive.root.path, f"{tmp_path}/new"
    )
    log(new_archive, USER, to_log_row(user(2, "an older name"), 4))
    assert content(new_archive) == REMAINING_ROWS
    assert "private" not in read_all_files_as_text(new_archive)
    assert content(old_archive) == rows_before


def test_later_writes_do_not_restore_erased_rows(spark, stored, tmp_path):
    (tmp_path / "people.csv").write_text("id\n1\n")
    dir_options = ["--archive", stored, "--output", f"{tmp_path}/erased"]
    main(["erase", f"{tmp_path}/people.csv", "--format", "csv", *dir_options])
    archive = Archive.create(spark, f"{tmp_path}/new", base=f"{tmp_path}/erased")
    posts = [
        post(10, 2, DAY, content="private post"),
        post(11, 2, DAY, user_id=1, content="to a friend"),
        post(13, 1, DAY, content="private news"),
    ]
    landing = write_landing_files(
        tmp_path / "landing", timeline_responses=[page(1, posts, [user(1, "private")])]
    )
    refresh_archive(spark, landing, archive.root.path)
    dump_df = make_df(
        spark, [reply(22, 11, 1, DAY, content="private dump")], REPLY.schema
    )
    import_table(dump_df, REPLY, archive.root.path)
    log(archive, POST, to_log_row(post(13, 2, DAY, content="private news"), 9))
    assert content(archive) == REMAINING_ROWS
    assert "private" not in read_all_files_as_text(archive)


def test_stream_removes_row_reassigned_to_erased_user(spark, stored, tmp_path):
    archive = erase_users(people(spark, 1), stored, f"{tmp_path}/first")
    versions = [thread(1, [reply(21, 10, 1, DAY)]), thread(2, [reply(21, 10, 2, DAY)])]
    dirs = (
        write_landing_files(tmp_path / "landing", reply_responses=versions),
        archive.root.path,
    )
    progress_dir = f"{tmp_path}/progress"
    ingest_stream(
        spark, *dirs, f"{tmp_path}/state", progress_dir=progress_dir
    ).awaitTermination()
    assert sorted(rows_of(read_progress(spark, progress_dir), "n_replies")) == [
        (0,),
        (1,),
    ]

    purged = erase_users(people(spark), archive.root.path, f"{tmp_path}/second")
    log(
        purged,
        REPLY,
        to_log_row(reply(21, 10, 2, DAY), 3),
        to_log_row(reply(23, 10, 1, DAY), 4),
    )
    assert (
        content(purged)
        == content(archive)
        == [row for row in REMAINING_ROWS if row[1] != 21]
    )
    assert "an answer" not in read_all_files_as_text(purged)


@pytest.mark.parametrize("table", ["purged_users", "replies"])
def test_interrupted_erase_output_is_unreadable_until_rerun(
    spark, stored, tmp_path, crash_at, table
):
    output_dir = f"{tmp_path}/new"
    with crash_at(table):
        erase_users(people(spark, 1), stored, output_dir)
    with pytest.raises(FileNotFoundError):
        load_tables(spark, output_dir)
    assert content(erase_users(people(spark, 1), stored, output_dir)) == REMAINING_ROWS


def test_rerun_preserves_later_writes_and_rejects_conflicting_arguments(
    spark, stored, tmp_path
):
    archive = erase_users(people(spark, 1), stored, f"{tmp_path}/new")
    log(archive, USER, to_log_row(user(3, "Cy"), 1))
    rerun_archive = erase_users(people(spark, 1), stored, archive.root.path)
    assert content(rerun_archive) == [*REMAINING_ROWS, ("users", 3, 3, None, "Cy")]
    with pytest.raises(ValueError, match="another list"):
        erase_users(people(spark, 2), stored, archive.root.path)
    with pytest.raises(ValueError, match="in use"):
        erase_users(people(spark, 1), stored, stored)


def test_erase_and_later_writes_avoid_redundant_scans(
    spark, tmp_path, monkeypatch, work_of
):
    monkeypatch.setattr(skew, "SMALL_TABLE_BYTES", 0)
    n_rows = 5_000
    posts = [post(post_id, post_id % 500, DAY) for post_id in range(n_rows)]
    versions = [to_log_row(row, 1, pos) for pos, row in enumerate(posts)]
    export_dir = write_export(tmp_path / "stored", posts=posts, post_versions=versions)
    first_dir = f"{tmp_path}/first"
    second_dir = f"{tmp_path}/second"

    def count_scans(action):
        return round(work_of(action).rows_read / n_rows)

    assert (
        count_scans(lambda: erase_users(people(spark, 1), export_dir, first_dir)) == 2
    )
    archive = Archive(spark, first_dir)
    assert (
        count_scans(
            lambda: archive.admit(POST, ExportReader(spark, export_dir).log(POST))
        )
        == 1
    )
    assert count_scans(lambda: log(archive, POST, *versions[::50])) == 0
    assert (
        count_scans(lambda: erase_users(people(spark, 2), first_dir, second_dir)) == 2
    )


def test_erase_preserves_null_and_duplicate_keys_and_import_does_not_overwrite(
    spark, tmp_path
):
    duplicate_rows = [
        reply(20, 10, 2, DAY),
        reply(21, 10, 2, DAY),
        reply(22, 10, 1, DAY),
    ] * 2
    null_key_rows = [
        reply(None, 10, 2, DAY, content="no key"),
        reply(None, None, None, None),
    ]
    export_dir = write_export(
        tmp_path / "stored", replies=[*duplicate_rows, *null_key_rows]
    )
    archive = erase_users(people(spark, 1, None), export_dir, f"{tmp_path}/first")
    log(
        archive,
        REPLY,
        *[to_log_row(reply(21, 10, None, DAY, content="edit"), None, None)] * 2,
    )
    dump_rows = [
        reply(reply_id, 10, 2, DAY, content="dump") for reply_id in (20, 21, 22, 23)
    ]
    import_table(make_df(spark, dump_rows, REPLY.schema), REPLY, archive.root.path)

    purged = erase_users(people(spark), archive.root.path, f"{tmp_path}/second")
    assert rows_of(purged.read().replies.orderBy("id", "content"), "id", "content") == [
        (None, None),
        (None, "no key"),
        (20, None),
        (20, None),
        (21, "edit"),
        (23, "dump"),
    ]
