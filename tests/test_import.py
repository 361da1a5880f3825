"""Tests for importing table dumps from another database."""

import json

import pytest
from pyspark.errors import PySparkException

from tests.builders import at, write_landing_files, page, post, rows_of, user
from threadtally.cli import main
from threadtally.jobs.collect import collect_archive
from threadtally.jobs.maintain import import_table
from threadtally.schemas import USER
from threadtally.sources.archive import Archive, load_table
from threadtally.sources.dumps import read_dump

# Synthetic CSV dump.
REPLIES_CSV = """\
id,user_id,parent,qualifier,posted,lang,content
700000000000001,1,10,"",1709208000.0,," two
lines, ""quoted"" \\ "
2,,10,says,999999999.0,en,
"""


def import_users(spark, base_dir, *rows):
    dump_path = base_dir / "users.json"
    dump_path.write_text("\n".join(map(json.dumps, rows)))
    import_table(
        read_dump(spark, str(dump_path), "json", USER), USER, str(base_dir / "archive")
    )


def test_csv_import_preserves_text_and_parses_timestamps(spark, tmp_path):
    dump_path = tmp_path / "replies.csv"
    archive_dir = str(tmp_path / "archive")
    dump_path.write_text(REPLIES_CSV)
    options = ["--format=csv", "--rename=parent=post_id", f"--archive={archive_dir}"]
    main(["import", "replies", str(dump_path), *options])
    assert sorted(
        rows_of(Archive(spark, archive_dir).read().replies.drop("seq", "pos"))
    ) == [
        (2, 10, None, at("2001-09-09 01:46:39"), "en", "says", None),
        (
            700000000000001,
            10,
            1,
            at("2024-02-29 12:00"),
            None,
            "",
            ' two\nlines, "quoted" \\ ',
        ),
    ]


def test_collected_rows_take_precedence_regardless_of_import_order(spark, tmp_path):
    archive_dir = str(tmp_path / "archive")
    fetched = page(
        1, [post(10, 1, "2024-01-01")], [user(1, "fetched"), user(2, "fetched")]
    )
    import_users(spark, tmp_path, user(1, "dumped"), user(3, "dumped"))
    collect_archive(
        spark,
        write_landing_files(tmp_path / "landing", timeline_responses=[fetched]),
        archive_dir,
    )
    import_users(spark, tmp_path, user(2, "again"), user(3, "again"), user(4, "again"))
    names = dict(rows_of(load_table(spark, archive_dir, USER), "id", "display_name"))
    assert names == {1: "fetched", 2: "fetched", 3: "dumped", 4: "again"}


def test_null_key_fails_entire_import(spark, tmp_path):
    with pytest.raises(PySparkException, match="without id"):
        import_users(spark, tmp_path, user(1, "Ann"), user(None, "Bo"))
    assert load_table(spark, str(tmp_path / "archive"), USER).isEmpty()
