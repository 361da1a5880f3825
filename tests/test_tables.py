from pathlib import Path
from random import Random

import pytest

from tests.builders import make_df, rows_of
from threadtally.sources import tables
from threadtally.sources.locations import Location
from threadtally.sources.tables import JsonTable, KeyedTable, Table

SCHEMA = "id bigint, text string, seq bigint, pos int"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "things"), SCHEMA, key=["id"])


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, values, SCHEMA)


def content(table, **options):
    return sorted(rows_of(table.read(**options)))


def test_location_lists_file_names_verbatim(spark, tmp_path):
    location = Location(spark, tmp_path)
    assert location.names() == (location / "absent").names() == []
    names = ["a, b", "50%20#?", "line\nbreak", "été", *map(str, range(500))]
    for name in names:
        (tmp_path / name).touch()
    assert location.names() == sorted(names)


def test_empty_path_is_rejected(spark):
    with pytest.raises(ValueError, match="must name"):
        Table(spark, "", SCHEMA)


def test_new_table_is_empty_with_expected_columns(table):
    table.create()
    assert table.read().columns == ["id", "text", "seq", "pos"]
    assert content(table) == []


def test_upsert_keeps_entire_latest_version_regardless_of_write_order(table, rows):
    table.upsert(rows((1, "first", 5, 9), (1, None, 6, 0), (2, "kept", 5, 1)))
    table.upsert(
        rows((1, "late but older", 4, 0), (2, "later place", 5, 2), (3, "new", 1, 0))
    )
    assert content(table) == [
        (1, None, 6, 0),
        (2, "later place", 5, 2),
        (3, "new", 1, 0),
    ]


@pytest.mark.parametrize("write", [KeyedTable.upsert, KeyedTable.append])
def test_result_is_independent_of_batching_order_and_duplicates(table, rows, write):
    rng = Random(3)
    versions = [(rng.randrange(15), f"v{i}", *divmod(i, 4)) for i in range(80)]
    shuffled = rng.sample(versions * 2, 160)
    for start in range(0, 160, 40):
        write(table, rows(*shuffled[start : start + 40]))
    assert content(table) == sorted({row[0]: row for row in versions}.values())


def test_upsert_is_idempotent(table, rows):
    batch_df = rows((1, "a", 1, 0), (2, "b", 1, 1))
    table.upsert(batch_df)
    dirs_before = table.root.names()
    assert table.upsert(batch_df).isEmpty()
    assert table.root.names() == dirs_before


@pytest.mark.parametrize("kind", [Table, JsonTable])
def test_write_is_discarded_only_if_all_files_are_empty(spark, tmp_path, kind):
    table = kind(spark, str(tmp_path), "id bigint")
    ids_df = spark.range(0, 4, 1, 4)
    for condition in ("id = 0", "id = 3", "id = 9"):
        table.append(ids_df.where(condition).selectExpr("nullif(id, 3) AS id"))
    assert len(table.commits()) == 2
    assert rows_of(table.read().orderBy("id")) == [(None,), (0,)]


def test_failed_write_is_not_visible_and_can_be_retried(table, rows, crash_at):
    table.upsert(rows((1, "old", 1, 0)))
    with crash_at("things"):
        table.upsert(rows((1, "new", 2, 0)))
    assert content(table) == [(1, "old", 1, 0)]
    assert len(table.superseded()) == 1

    table.upsert(rows((1, "new", 2, 0)))
    assert content(table) == [(1, "new", 2, 0)]


def test_reads_are_consistent_before_during_and_after_compaction(table, rows, crash_at):
    table.append(rows((1, "old", 1, 0), (2, "only", 1, 1)))
    table.append(rows((1, "new", 2, 0)))
    expected = content(table)
    pre_compaction_df = table.read()
    with crash_at("things"):
        table.compact()
    assert content(table) == expected

    table.compact()
    assert sorted(rows_of(table.written_rows())) == content(table) == expected
    assert sorted(rows_of(pre_compaction_df)) == expected
    assert len(table.paths()) == 1
    assert len({Path(path).name for path in table.superseded()}) == 3
    assert all(Path(path).exists() for path in table.superseded())


def test_small_appends_do_not_trigger_compaction_of_large_table(
    table, rows, monkeypatch
):
    monkeypatch.setattr(tables, "COMMITS_BEFORE_COMPACTION", 1)
    large_df = rows(*((i, str(i), 1, i) for i in range(5_000)))
    table.replace(large_df)
    for seq in (2, 3):
        table.append(rows((1, "edit", seq, 0)))
    assert not table.needs_compaction()
    table.append(large_df)
    assert table.needs_compaction()


def test_small_commits_are_compacted_without_rewriting_snapshot(
    table, rows, monkeypatch, crash_at
):
    monkeypatch.setattr(tables, "COMMITS_BEFORE_COMPACTION", 3)
    table.replace(rows(*((i, str(i), 1, 0) for i in range(20_000))))
    [snapshot_path] = table.paths()
    for seq in range(2, 14):
        table.append(rows((seq % 5, "edit", seq, 0), (10, "too old", 0, seq)))
        if seq == 5:
            with crash_at("things"):
                table.tidy()
        table.tidy()
        assert table.paths()[0] == snapshot_path and len(table.paths()) <= 4

    def get_updated_seqs(**options):
        return sorted(rows_of(table.read(**options).where("seq <> 1"), "seq"))

    assert get_updated_seqs() == [(9,), (10,), (11,), (12,), (13,)]
    assert get_updated_seqs(before=3) == [(2,), (3,)]
    assert table.read().count() == 20_000


def test_compaction_preserves_version_ordering(table, rows):
    table.append(rows((1, "new", 2, 0), (2, "old", 2, 1), (3, "only", 2, 2)))
    table.compact()
    table.append(rows((1, "old", 1, 0), (2, "new", 3, 0)))
    assert content(table) == [(1, "new", 2, 0), (2, "new", 3, 0), (3, "only", 2, 2)]


def test_all_versions_includes_rows_from_partitioned_base(spark, tmp_path, rows):
    base = str(tmp_path / "base")
    rows((1, "a", None, None), (2, "b", None, None)).write.parquet(
        base, partitionBy="text"
    )
    table = KeyedTable(spark, str(tmp_path / "things"), SCHEMA, key=["id"], base=base)
    table.append(rows((2, "edit", 1, 0), (3, "new", 1, 1)))
    versions = sorted(rows_of(table.all_versions(), "id", "text", "in_base"))
    assert versions == [
        (1, "a", True),
        (2, "b", True),
        (2, "edit", False),
        (3, "new", False),
    ]


def test_numbered_commits_are_idempotent_and_support_time_travel(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), SCHEMA)
    for commit_number in (0, 1, 1):
        table.append(rows((commit_number, "x", 0, 0)), commit_number)
    table.compact()
    assert rows_of(table.append(rows((1, "x", 0, 0)), 1), "id") == [(1,)]
    assert [
        len(content(table, before=commit_number)) for commit_number in (0, 1, 2)
    ] == [0, 1, 2]


def test_unrelated_files_in_table_directory_are_not_modified_or_listed(
    spark, tmp_path, rows
):
    (tmp_path / "notes.txt").write_text("mine")
    table = Table(spark, str(tmp_path))
    table.replace(rows((1, "first", 0, 0)))
    [first_path] = table.paths()
    table.replace(rows((2, "second", 0, 0)))
    assert content(table) == [(2, "second", 0, 0)]
    assert (tmp_path / "notes.txt").read_text() == "mine"
    commit_marker = tmp_path / "_commits" / Path(first_path).name
    assert table.superseded() == [str(commit_marker), first_path]
