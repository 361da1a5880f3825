"""Test the CLI end to end, from landing files to reports."""

import json
from datetime import UTC, datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    to_log_row,
    write_landing_files,
    page,
    post,
    reply,
    rows_of,
    thread,
    user,
)
from threadtally.cli import main


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a command runner that fills in the named directory options and returns stdout."""
    write_landing_files(
        tmp_path / "landing",
        timeline_responses=[
            page(1, [post(10, 1, "2024-03-05")], [user(1, "Ann")], account_id=1)
        ],
        reply_responses=[thread(2, [reply(100, 10, 1, "2024-03-06")])],
        reply_versions=[
            to_log_row(reply(100 + seq, 10, 1, None), seq) for seq in (0, 1)
        ],
    )

    def run_command(name, folders, *arguments):
        options = [f"--{folder}={tmp_path / folder}" for folder in folders.split()]
        main([name, *options, *arguments])
        return capsys.readouterr().out.strip()

    return run_command


def test_collect_backfill_compact_and_report(spark, tmp_path, run):
    run("init", "archive")
    run("ingest", "landing archive checkpoint")
    assert "2024-03-05T00:00:00" in run("status", "archive")

    older_page = page(3, [post(9, 1, "2024-01-31")], [user(1, "Anna")])
    write_landing_files(tmp_path / "landing", timeline_responses=[older_page])
    run("backfill", "landing archive")
    assert "inserted" not in run("refresh", "landing archive")
    run("compact", "archive")
    assert str(tmp_path / "archive/posts") in run(
        "superseded", "", str(tmp_path / "archive")
    )

    report_df = spark.read.parquet(
        run("report", "archive output", "--as-of=2024-03-01")
    )
    assert sorted(rows_of(report_df, "month", "username", "count")) == [
        ("2024-01", "Anna", 1),
        ("2024-02", "Anna", 0),
        ("2024-03", "Anna", 2),
    ]


def test_query_and_sql_commands_read_collected_archive(spark, tmp_path, run):
    run("run", "landing archive output")
    assert "Ann" in run("query", "", "user_summary", f"--data={tmp_path / 'archive'}")
    output_path = run(
        "sql", "archive save-to", "SELECT id FROM replies JOIN posts USING (post_id)"
    )
    assert rows_of(spark.read.parquet(output_path)) == [(100,)]


@pytest.mark.parametrize(
    ("name", "folders", "arguments", "table"),
    [
        (
            "matrix",
            "archive output",
            ["--as-of=2024-03-01", "--names", "Ann"],
            "matrix",
        ),
        ("matrix", "archive output", ["--as-of=2024-03-01"], "legend"),
        ("accounts", "landing output", ["--as-of=2024-03-01"], "reports"),
        ("sample", "archive output", ["--fraction=1"], "replies"),
        ("watch", "landing output", ["account-cursors"], "cursors"),
        ("announce", "landing archive output", [], "replies"),
    ],
)
def test_command_writes_output_table(
    spark, tmp_path, run, name, folders, arguments, table
):
    run("collect", "landing archive")
    run(name, folders, *arguments)
    assert spark.read.parquet(str(tmp_path / "output" / table / "0*")).count() == 1


def test_query_defaults_to_today_and_latest_post_unless_overridden(tmp_path, run):
    write_landing_files(
        tmp_path / "landing",
        timeline_responses=[page(3, [post(1111, 1, "2024-03-05")])],
    )
    run("collect", "landing archive")
    run_query = partial(run, "query", "", f"--data={tmp_path / 'archive'}")
    output_path = run_query("month_spine", f"--save-to={tmp_path / 'months'}")
    assert (
        max(pq.read_table(output_path)["month"].to_pylist())
        == f"{datetime.now(UTC):%Y-%m}"
    )
    assert "2024-05" not in run_query("month_spine", "--as-of=2024-04-30")
    assert "|1111 " in run_query("timeline_page")
    next_page = run_query(
        "timeline_page", "--before=2024-03-05T00:00", "--before-id=1111"
    )
    assert "|10 " in next_page and "|1111 " not in next_page
    with pytest.raises(SystemExit, match="takes no as_of"):
        run_query("timeline_page", "--as-of=2024-04-30")


def test_ingest_logs_metrics_then_merge_and_export_succeed(tmp_path, run, caplog):
    run("ingest", "landing archive checkpoint", "--key=responses=comments")
    assert "'batch_id': 0, 'n_users': 1, 'n_posts': 1, 'n_replies': 0" in caplog.text
    landing_dir = tmp_path / "landing"
    assert "|replies   |logged|false   |2 " in run(
        "merge", "archive", f"logged={landing_dir}"
    )
    files = Path(run("export", "archive output", "--part-size=1")).glob("*.json")
    documents = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert sorted(document["replies"][0]["id"] for document in documents) == [100, 101]
    assert documents[0]["post"]["posted"] == "2024-03-05T00:00:00.000000Z"
