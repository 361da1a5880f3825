"""Tests for streaming output after each micro-batch and across restarts and failures."""

from functools import partial

import pytest

from tests.builders import (
    to_log_row,
    at,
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
from tests.comparison import assert_matches_sql, sql_rows
from threadtally.operators.listing import list_rows
from threadtally.plans import streams
from threadtally.schemas import ARRIVAL_COLUMNS, FEEDS, REPLY, SOURCE_COLUMN, USER
from threadtally.sources import tables
from threadtally.sources.archive import Archive
from threadtally.sources.export import ExportReader
from threadtally.sources.landing import Landing
from threadtally.sources.replay import FeedReplayer
from threadtally.streaming import activity, ingest, monitors, progress, threads

STREAMS = {
    "stream_monthly_activity": (
        activity.stream_monthly_activity,
        activity.read_monthly_activity,
    ),
    "stream_thread_state": (threads.stream_thread_state, threads.read_thread_state),
    "stream_reply_bursts": (threads.stream_reply_bursts, threads.read_reply_bursts),
    "stream_account_cursors": (
        monitors.stream_account_cursors,
        monitors.read_account_cursors,
    ),
    "stream_fetch_health": (monitors.stream_fetch_health, monitors.read_fetch_health),
}


@pytest.fixture
def step(spark, tmp_path):
    """Provide a helper that writes landing files, runs a stream to completion and returns its rows."""

    def run(start_stream, read_output, **feeds):
        output_dir = str(tmp_path / "output")
        start_stream(
            Landing(spark, write_landing_files(tmp_path / "landing", **feeds)),
            output_dir,
        ).awaitTermination()
        return sorted(rows_of(read_output(spark, output_dir)))

    return run


@pytest.fixture
def follow(spark, tmp_path):
    """Provide a helper that ingests responses on top of ``base`` and returns the latest progress metrics."""

    def run(base, **feeds):
        archive = Archive.create(spark, f"{tmp_path}/archive", base=base)
        dirs = (
            write_landing_files(tmp_path / "landing", **feeds),
            archive.root.path,
            f"{tmp_path}/checkpoint",
        )
        ingest.ingest_stream(
            spark, *dirs, progress_dir=f"{tmp_path}/rows"
        ).awaitTermination()
        return max(rows_of(progress.read_progress(spark, f"{tmp_path}/rows")))[1:]

    return run


@pytest.mark.parametrize(("table", "after"), [("replies", False), ("posts", True)])
def test_ingest_recovers_from_failed_batch_without_data_loss_or_duplicates(
    spark, unruly_dir, tmp_path, monkeypatch, crash_at, table, after
):
    monkeypatch.setattr(tables, "COMMITS_BEFORE_COMPACTION", 2)
    replayer = FeedReplayer(ExportReader(spark, unruly_dir), FEEDS, waves=2)
    dirs = (replayer.landing, str(tmp_path / "archive"), str(tmp_path / "checkpoint"))
    for batch_index in replayer.waves():
        if batch_index == 1:
            with crash_at(table, after):
                ingest.ingest_stream(spark, *dirs).awaitTermination()
        ingest.ingest_stream(spark, *dirs).awaitTermination()
    archive = Archive(spark, dirs[1])
    assert_matches_sql(
        list_rows(archive.read(), *ARRIVAL_COLUMNS), "collect_archive", unruly_dir
    )
    rejects_df = archive.rejects.written_rows().drop("line", SOURCE_COLUMN)
    assert_matches_sql(rejects_df, "reject_records", unruly_dir)
    assert len(archive.table(USER).paths()) == 1


def test_ingest_processes_files_in_batches_exactly_once(spark, tmp_path):
    def run_ingest(*seqs):
        for seq in seqs:
            response = page(seq, [post(1, 1, "2024-01-01", content=f"edit {seq}")])
            write_landing_files(tmp_path / "landing", timeline_responses=[response])
        dirs = (str(tmp_path / name) for name in ("landing", "archive", "checkpoint"))
        query = ingest.ingest_stream(spark, *dirs, files_per_batch=1)
        query.awaitTermination()
        return [
            progress.numInputRows
            for progress in query.recentProgress
            if progress.numInputRows
        ]

    assert run_ingest(5, 9) == [1, 1]
    assert run_ingest() == []
    assert run_ingest(7) == [1]
    posts_df = Archive(spark, str(tmp_path / "archive")).read().posts
    assert rows_of(posts_df, "content") == [("edit 9",)]


def test_ingest_batch_is_parsed_once_and_read_once_per_table(spark, tmp_path, work_of):
    dirs = [str(tmp_path / name) for name in ("landing", "archive", "checkpoint")]

    def run_ingest(*seqs):
        # The truncated body is synthetic. A reply with a null timestamp is also rejected.
        replies = [
            reply(reply_id, 1, 1, "2024-01-01" if reply_id else None)
            for reply_id in range(2_000)
        ]
        reply_responses = [
            {"seq": None, "body": "{"},
            *(thread(seq, replies) for seq in seqs),
        ]
        pages = [page(seq, [post(1, 1, "2024-01-01")], [user(1, None)]) for seq in seqs]
        write_landing_files(
            tmp_path / "landing",
            timeline_responses=pages,
            reply_responses=reply_responses * 2,
        )
        ingest.ingest_stream(spark, *dirs).awaitTermination()

    run_ingest(1)
    archive = Archive(spark, dirs[1])
    # Two extra stages: one parses the batch and one reads the stored rejects.
    assert (
        work_of(partial(run_ingest, 1, 2)).scanning_stages
        == len(archive.all_tables()) + 2
    )
    assert rows_of(archive.rejects.read().orderBy("seq"), "seq", "reason") == [
        (None, "bad_response"),
        (None, "bad_response"),
        (1, "bad_timestamp"),
        (2, "bad_timestamp"),
    ]


def test_progress_has_one_row_per_batch_and_recounts_only_after_failure(
    spark, tmp_path, monkeypatch, crash_at
):
    dirs = [str(tmp_path / name) for name in ("landing", "archive", "checkpoint")]
    count_calls, original_count = [], progress._count
    monkeypatch.setattr(
        progress,
        "_count",
        lambda rows: count_calls.append(rows) or original_count(rows),
    )

    def run_ingest(*pages):
        if pages:
            write_landing_files(tmp_path / "landing", timeline_responses=pages)
        ingest.ingest_stream(
            spark, *dirs, progress_dir=f"{tmp_path}/rows"
        ).awaitTermination()

    run_ingest(
        page(5, [post(1, 1, "2024-01-01"), post(2, 1, "2024-03-01")], [user(1, "Ann")])
    )
    run_ingest(
        page(6, [post(1, 1, "2024-04-01")], [user(1, "Anna")]),
        page(4, [post(2, 1, "2001-01-01")]),
    )
    assert len(count_calls) == 1
    with crash_at("rows"):
        run_ingest(page(7, [post(3, 2, "2024-02-01")], [user(2, "Bo")]))
    run_ingest()
    assert sorted(rows_of(progress.read_progress(spark, f"{tmp_path}/rows"))) == [
        (-1, 0, 0, 0, None, None),
        (0, 1, 2, 0, at("2024-01-01"), at("2024-03-01")),
        (1, 1, 2, 0, at("2024-03-01"), at("2024-04-01")),
        (2, 2, 3, 0, at("2024-02-01"), at("2024-04-01")),
    ]


def test_progress_update_scans_stored_posts_once(tmp_path, follow, work_of):
    n_posts = 5_000
    posts = [post(post_id, 1, "2024-01-01") for post_id in range(n_posts)]
    base = write_export(tmp_path / "stored", posts=posts)
    follow(base)
    metrics = work_of(lambda: follow(base, timeline_responses=[page(1, posts[::50])]))
    assert n_posts <= metrics.rows_read < 1.5 * n_posts


def test_progress_handles_duplicate_ids_null_keys_and_late_versions(tmp_path, follow):
    january = "2024-01-01"
    march = "2024-03-01"
    may = "2024-05-01"
    base = write_export(
        tmp_path / "stored",
        users=[user(1, None), user(None, "Ann"), user(None, "Bo")],
        posts=[
            post(1, 1, january),
            post(1, 1, may),
            post(2, 1, None),
            post(None, 1, None),
        ],
        replies=[reply(None, 1, 1, None), reply(1, 1, 1, None)],
    )

    def run_ingest(seq, posts, *ids):
        pages = [page(seq, posts, [user(user_id, None) for user_id in ids])] * 2
        reply_responses = [
            thread(seq, [reply(reply_id, 1, None, may) for reply_id in ids])
        ] * 2
        return follow(base, timeline_responses=pages, reply_responses=reply_responses)

    assert follow(base) == (3, 4, 2, at(january), at(may))
    assert run_ingest(5, [post(1, 1, march)], 1, 2, None) == (
        4,
        3,
        3,
        at(march),
        at(march),
    )
    assert run_ingest(4, [post(1, 1, january), post(2, 1, may)], 2, 3) == (
        5,
        3,
        4,
        at(march),
        at(may),
    )
    assert run_ingest(5, [post(1, 1, march)], 1, 2, None) == (
        5,
        3,
        4,
        at(march),
        at(may),
    )
    assert run_ingest(6, []) == (5, 3, 4, at(march), at(may))


def test_stream_uses_rocksdb_state_store_without_changing_session_config(
    spark, tmp_path
):
    landing_dir = write_landing_files(
        tmp_path / "landing", reply_versions=[to_log_row(reply(1, 1, 1, None), 1)]
    )
    query = threads.stream_reply_bursts(
        Landing(spark, landing_dir), str(tmp_path / "output")
    )
    query.awaitTermination()
    assert "rocksdb" in query.lastProgress.json
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_monthly_counts_reflect_late_profiles_renames_and_edits(step):
    run_stream = partial(step, *STREAMS["stream_monthly_activity"])
    assert run_stream(post_versions=[to_log_row(post(1, 7, "2024-03-01"), 5)]) == []
    assert run_stream(user_versions=[to_log_row(user(7, "Ann"), 5)]) == [
        ("2024-03", "Ann", 1)
    ]
    assert run_stream(
        user_versions=[to_log_row(user(7, "Anna"), 6)],
        post_versions=[to_log_row(post(1, 7, "2001-01-01"), 6)],
    ) == [("2001-01", "Anna", 1)]
    assert run_stream(user_versions=[to_log_row(user(7, "Older"), 1)]) == [
        ("2001-01", "Anna", 1)
    ]


def test_compaction_drops_counts_for_previous_usernames(
    spark, step, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "COMMITS_BEFORE_COMPACTION", 1)
    run_stream = partial(step, *STREAMS["stream_monthly_activity"])
    posts = [to_log_row(post(1, 7, "2024-03-01"), 1)]
    for seq, name in enumerate(["Ann", "Anna"]):
        run_stream(user_versions=[to_log_row(user(7, name), seq)], post_versions=posts)
    written_df = tables.Table(spark, str(tmp_path / "output/counts")).written_rows()
    assert rows_of(written_df, "username") == [("Anna",)]


def test_reply_is_counted_only_under_current_parent(step):
    run_stream = partial(step, *STREAMS["stream_thread_state"])
    original, reparented = (
        to_log_row(reply(1, parent_id, 7, "2024-03-01"), parent_id)
        for parent_id in (10, 20)
    )
    assert run_stream(reply_versions=[original]) == [
        (10, False, None, 1, 1, at("2024-03-01"))
    ]
    assert run_stream(
        reply_versions=[reparented], post_versions=[to_log_row(post(20, 8, None), 1)]
    ) == [(20, True, 8, 1, 1, at("2024-03-01"))]


def test_late_reply_merges_two_bursts(step):
    def run_stream(*times):
        replies = [reply(int(time), 10, 7, f"20240301T{time}") for time in times]
        log_rows = [to_log_row(row, row["id"]) for row in replies]
        bursts = step(*STREAMS["stream_reply_bursts"], reply_versions=log_rows)
        return [
            (f"{start:%H%M}", f"{end:%H%M}", n_events)
            for _, start, end, n_events in bursts
        ]

    assert run_stream("1000", "1010", "1120", "1130", "1140") == [("1120", "1140", 3)]
    assert run_stream("1020", "1130") == [("1000", "1020", 3), ("1120", "1140", 3)]
    assert run_stream("1050") == [("1000", "1140", 7)]


def test_new_reply_is_emitted_immediately_and_never_updated(spark, step):
    stored_df = make_df(spark, [reply(1, 10, 7, None)], REPLY.schema)
    start_stream = partial(threads.stream_new_replies, stored=stored_df)

    def run_stream(seq, *ids):
        log_rows = [
            to_log_row(reply(reply_id, 10, None, None), seq, reply_id)
            for reply_id in ids
        ]
        return step(start_stream, threads.read_new_replies, reply_versions=log_rows)

    assert run_stream(5, 1, 2, 2) == [(2, 5, 2, 10, None)]
    assert run_stream(3, 1, 2, 3) == [(2, 5, 2, 10, None), (3, 3, 3, 10, None)]


@pytest.mark.parametrize("folder", ["sample_dir", "unruly_dir"])
def test_exactly_one_version_of_each_new_reply_is_emitted(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    new_replies_sql = """
        SELECT id, seq, pos, post_id, user_id FROM reply_versions ANTI JOIN replies USING (id)"""
    versions = set(sql_rows(data_dir, new_replies_sql))
    emitted_rows = rows_of(streams.stream_new_replies(spark, data_dir, waves=3))
    assert set(emitted_rows) <= versions
    assert sorted(row[0] for row in emitted_rows) == sorted(
        {row[0] for row in versions}
    )
