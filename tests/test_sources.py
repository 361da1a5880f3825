"""Tests for archives built from multiple sources or with service-specific JSON key names."""

import json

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
    write_export,
)
from threadtally.jobs.collect import collect_archive, refresh_archive
from threadtally.jobs.merge import LANDED, LOGGED, STORED, Source, merge_collections
from threadtally.plans import writes
from threadtally.schemas import USER
from threadtally.sources.archive import Archive, load_table, load_tables
from threadtally.sources.export import ExportReader
from threadtally.sources.landing import Landing

POST = post(10, 1, "2024-01-01")


def names(users_df):
    return dict(rows_of(users_df, "id", "display_name"))


def write_landing_users(landing_dir, seq, *users):
    return write_landing_files(
        landing_dir,
        timeline_responses=[page(seq, [POST], users), {"seq": 0, "body": ""}],
    )


def test_later_source_takes_precedence_regardless_of_seq(spark, tmp_path):
    archive_dir = str(tmp_path / "archive")
    first_landing_dir = write_landing_users(
        tmp_path / "first", 900, user(1, "Ann"), user(2, "Bo")
    )
    collect_archive(spark, first_landing_dir, archive_dir)
    refreshed = refresh_archive(
        spark, write_landing_users(tmp_path / "next", 2, user(1, "Anna")), archive_dir
    )
    assert sorted(rows_of(refreshed.users, "id", "change")) == [
        (1, "updated"),
        (2, "unchanged"),
    ]

    archive = Archive(spark, archive_dir)
    logs_dir = write_landing_files(
        tmp_path / "logs", user_versions=[to_log_row(user(2, "Bob"), 1)]
    )
    archive.upsert(USER, Landing(spark, logs_dir).log(USER), source="logs")
    collect_archive(spark, first_landing_dir, archive_dir)
    assert names(archive.read().users) == {1: "Anna", 2: "Bob"}
    assert archive.rejects.read().count() == 2


def test_refreshed_export_rows_are_visible_to_all_readers(spark, tmp_path):
    export_dir = write_export(
        tmp_path / "export",
        users=[user(1, "Ann")],
        user_versions=[to_log_row(user(3, "Cy"), 1)],
    )
    refresh_archive(
        spark,
        write_landing_users(tmp_path / "in", 50, user(2, "Bo"), user(3, "C")),
        export_dir,
    )
    expected_names = {1: "Ann", 2: "Bo", 3: "C"}
    assert names(ExportReader(spark, export_dir).table(USER)) == expected_names
    assert names(writes.upsert_users(spark, export_dir)) == expected_names | {3: "Cy"}
    for _ in range(2):
        overlay = Archive.create(spark, str(tmp_path / "overlay"), base=export_dir)
        assert names(overlay.read().users) == expected_names
    nested_overlay = Archive.create(
        spark, str(tmp_path / "third"), base=overlay.root.path
    )
    assert names(nested_overlay.read().users) == expected_names


def test_merge_reports_conflicts_and_preserves_existing_source_precedence(
    spark, tmp_path
):
    export_dir = write_export(
        tmp_path / "export", users=[user(n, "old") for n in (1, 2, 3)]
    )
    landing_dir = write_landing_users(
        tmp_path / "landing", 900, user(2, "old"), user(3, "fetched")
    )
    write_landing_files(
        tmp_path / "landing", user_versions=[to_log_row(user(3, None), 1)] * 2
    )
    sources = [
        Source(STORED, export_dir),
        Source(LANDED, landing_dir),
        Source(LOGGED, landing_dir),
    ]
    for input_sources in (sources, [*reversed(sources), sources[0]]):
        merged_df = merge_collections(
            spark, input_sources, str(tmp_path / "archive")
        ).users
        assert sorted(
            rows_of(merged_df, "id", "display_name", "source", "n_sources", "conflict")
        ) == [
            (1, "old", STORED, 1, False),
            (2, "old", LANDED, 2, False),
            (3, None, LOGGED, 3, True),
        ]
    assert load_table(spark, str(tmp_path / "archive"), USER).count() == 3


def test_key_mapping_produces_same_archive_and_preserves_values(spark, tmp_path):
    # Synthetic key names. The mapping also swaps "lang" and "content".
    key_mapping = {
        "posts": "a.b `c`",
        "post_users": "who",
        "responses": "re",
        "post_id": "nid",
    }
    key_mapping |= {"lang": "content", "content": "lang"}
    canonical_feeds = {
        "timeline_responses": [
            page(1, [{**POST, "content": '"posts":'}], [user(1, "nid")])
        ],
        "reply_responses": [thread(2, [reply(100, 10, 1, "2024-01-02", lang="en")])],
    }

    def remap_response(response):
        def rename_keys(record):
            extra = {"post_id": 7} if "post_id" in record else {}
            return extra | {
                key_mapping.get(key, key): value for key, value in record.items()
            }

        return {
            **response,
            "body": json.dumps(json.loads(response["body"], object_hook=rename_keys)),
        }

    remapped_feeds = {
        name: list(map(remap_response, responses))
        for name, responses in canonical_feeds.items()
    }
    collect_archive(
        spark,
        write_landing_files(tmp_path / "usual", **canonical_feeds),
        str(tmp_path / "a"),
    )
    collect_archive(
        spark,
        write_landing_files(tmp_path / "sent", **remapped_feeds),
        str(tmp_path / "b"),
        key_mapping,
    )
    canonical_rows, remapped_rows = (
        list(map(rows_of, load_tables(spark, str(tmp_path / n)))) for n in "ab"
    )
    assert canonical_rows == remapped_rows and all(canonical_rows)
    with pytest.raises(ValueError, match="not keys of a response: notes"):
        collect_archive(
            spark, str(tmp_path / "sent"), str(tmp_path / "c"), {"notes": "posts"}
        )
