"""Test queries against hand-computed results on small inputs with ties, nulls and duplicates."""

from datetime import date

import pytest

from tests.builders import (
    to_log_row,
    at,
    page,
    post,
    reply,
    rows_of,
    thread,
    user,
    write_export,
)
from threadtally.plans.catalog import get_named_queries

QUERIES = get_named_queries()


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, **tables):
        return sorted(rows_of(QUERIES[name](spark, write_export(tmp_path, **tables))))

    return run_query


def make_posts(day, *owners):
    return [
        post(int(day.replace("-", "")) * 100 + n, owner, day)
        for n, owner in enumerate(owners)
    ]


def test_ingest_progress(run):
    assert run(
        "ingest_progress",
        user_versions=[to_log_row(user(1, "Ann"), 1)] * 2
        + [to_log_row(user(1, "Anna"), 7)],
        post_versions=[
            to_log_row(post(10, 1, "2024-01-01"), 9),
            to_log_row(post(10, 1, None), 3),
            to_log_row(post(10, 1, "2001-01-01"), 7),
        ],
        reply_versions=[to_log_row(reply(100, 10, 1, "2030-01-01"), 3)],
    ) == [
        (1, 1, 0, 0, None, None),
        (3, 1, 1, 1, None, None),
        (7, 1, 1, 1, at("2001-01-01"), at("2001-01-01")),
        (9, 1, 1, 1, at("2001-01-01"), at("2024-01-01")),
    ]


def test_user_name_history(run):
    names = [
        ("Ann", 1, 0),
        ("Ann", 1, 0),
        ("Ann", 2, 0),
        (None, 2, 1),
        (None, 3, 0),
        ("", 4, 0),
    ]
    log = [
        to_log_row(user(1, name), *seq_pos)
        for name, *seq_pos in [("Ann", 5, 0), *names]
    ]
    assert run("user_name_history", user_versions=log) == [
        (1, 1, "Ann", 1, 2, 2),
        (1, 2, None, 2, 4, 2),
        (1, 3, "", 4, 5, 1),
        (1, 4, "Ann", 5, None, 1),
    ]


def test_post_change_feed(run):
    stored = post(10, 1, "2024-01-01", content="a")
    edit = to_log_row({**stored, "content": None, "lang": "en"}, 1, 1)
    log = [
        to_log_row(stored, 1),
        edit,
        edit,
        to_log_row(stored, 2),
        to_log_row(post(11, 1, None), 3),
    ]
    assert run("post_change_feed", posts=[stored], post_versions=log) == [
        (1, 1, 10, "update", "content,lang"),
        (2, 0, 10, "update", "content,lang"),
        (3, 0, 11, "insert", ""),
    ]


def test_replies_with_name_at_arrival(run):
    names = [("Ann", 2, 0), ("Anna", 2, 1), (None, 4, 0), ("Nan", 6, 0)]
    arrivals = [
        (100, 1, 1),
        (101, 1, 2),
        (101, 2, 3),
        (102, 1, 5),
        (102, 1, 5),
        (103, None, 6),
    ]
    assert run(
        "replies_with_name_at_arrival",
        user_versions=[to_log_row(user(1, name), *seq_pos) for name, *seq_pos in names],
        reply_versions=[
            to_log_row(reply(key, 10, author, None), seq)
            for key, author, seq in arrivals
        ],
    ) == [
        (100, 1, 1, None, "Nan"),
        (101, 1, 2, "Anna", "Nan"),
        (102, 1, 5, None, "Nan"),
        (103, None, 6, None, None),
    ]


def test_response_field_drift(run):
    first = {"seq": 1, "body": '{"responses": [{"id": 1, "ID": {"lang": 2}}, {}, 5]}'}
    later = [
        {"seq": 4, "body": '{"responses": [{"id": null}]}'},
        {"seq": 9, "body": '{"id": 1}'},
    ]
    assert run("response_field_drift", reply_responses=[first, first, *later]) == [
        ("reply", "ID", False, 1, 0, 2, 1, 1),
        ("reply", "id", True, 2, 1, 1, 1, 4),
    ]


def test_vanished_replies(run):
    retained, vanished, invalid = (
        reply(key, 10, 7, "2024-01-01") for key in (100, 101, None)
    )
    undated = reply(102, 10, 7, None)
    other_post_reply = reply(103, 11, 7, None)
    latest = thread(2, [retained, undated, invalid], post_id=10)
    responses = [
        thread(1, [retained, vanished], post_id=10),
        latest,
        latest,
        {"seq": 3, "post_id": 10},
    ]
    stored = [retained, vanished, undated, other_post_reply]
    assert run("vanished_replies", replies=stored, reply_responses=responses) == [
        (101, 10, 7, 2, 1)
    ]


def test_page_refetch_list(run):
    def make_response(seq, account_id, page_offset, is_valid):
        params = {"account_id": account_id, "page_offset": page_offset}
        return (
            page(seq, [], **params)
            if is_valid
            else {"seq": seq, "body": "<html>", **params}
        )

    requests = [
        *[(1, 1, None, True), (2, 1, None, False), (2, 1, None, False)],
        *[
            (3, 2, "a", False),
            (4, 2, "a", True),
            (5, 2, "b", False),
            (6, None, "b", False),
        ],
    ]
    assert run(
        "page_refetch_list",
        timeline_responses=[make_response(*row) for row in requests],
    ) == [
        (1, None, 2, 2, 1),
        (2, "b", 1, 5, None),
    ]


def test_monthly_leaders(run):
    users = [*map(user, range(11), "abcdefghijk"), user(11, "k"), user(12, None)]
    posts = make_posts("2024-01-31", *range(11)) + make_posts(
        "2024-02-01", 10, 11, 0, 12, 12, 99
    )
    assert run(
        "monthly_leaders", users=users, posts=posts + make_posts("2024-04-01", 0)
    ) == [
        *(
            ("2024-01", rank, name, 1, None)
            for rank, name in enumerate("abcdefghij", start=1)
        ),
        ("2024-02", 1, "k", 2, 11),
        ("2024-02", 2, "a", 1, 1),
        ("2024-04", 1, "a", 1, None),
    ]


def test_activity_concentration(run):
    posts = make_posts("2024-01-01", 1, 1, 1, 2, None) + make_posts(
        "2024-02-01", 1, 2, 3, 4
    )
    assert run(
        "activity_concentration", posts=posts, replies=[reply(1, 1, 1, None)]
    ) == [
        ("2024-01", 2, 4, 0.75, 1, 0.25),
        ("2024-02", 4, 4, 0.25, 2, 0.0),
    ]


def test_rolling_active_users(run):
    posts = make_posts("2024-01-01", 1, 1, 2, None) + make_posts("2024-01-31", 1)
    daily_rows = run(
        "rolling_active_users", posts=posts, replies=[reply(1, 1, 3, None)]
    )
    assert [day for day, *_ in daily_rows] == [
        date(2024, 1, day) for day in range(1, 32)
    ]
    assert [metrics for _, *metrics in daily_rows] == (
        [[3, 2, 2, 2]] + [[0, 0, 2, 2]] * 6 + [[0, 0, 0, 2]] * 23 + [[1, 1, 1, 1]]
    )


def test_first_reply_delay_by_month(run):
    posts = [
        *(post(key, 1, "2024-01-31") for key in (1, 2, 3)),
        post(4, 1, "2024-02-01"),
    ]
    eligible = [
        (1, 2, "2024-01-31"),
        (2, 2, "2024-02-01 00:00:00.9"),
        (2, 3, "2024-03-01"),
    ]
    excluded = [
        (3, 1, "2024-02-01"),
        (3, None, "2024-02-01"),
        (3, 2, "2024-01-30"),
        (4, 2, None),
    ]
    replies = [reply(key, *row) for key, row in enumerate(eligible + excluded)]
    posts.append(post(5, None, "2024-02-01"))
    assert run("first_reply_delay_by_month", posts=posts, replies=replies) == [
        ("2024-01", 3, 2, 0, 86_400),
        ("2024-02", 1, 0, None, None),
    ]


def test_account_timeline_reports(run):
    shared = post(10, 1, "2024-10-01")
    pages = [
        page(1, [shared, post(11, 9, "2020-01-01")], [user(1, "Ann")], account_id=7),
        page(2, [shared, post(12, 1, "2025-01-01")], account_id=7),
        page(
            3,
            [post(13, 1, "2024-12-31")],
            [user(1, "Anna"), user(2, "Bo")],
            account_id=8,
        ),
        page(4, [post(14, 1, "2019-01-01")], account_id=None),
    ]
    threads = [thread(5, [reply(100, 10, 2, "2024-12-01")])] * 2
    assert run(
        "account_timeline_reports", timeline_responses=pages, reply_responses=threads
    ) == [
        (7, "2024-10", "Anna", 1),
        (7, "2024-11", None, 0),
        (7, "2024-12", "Bo", 1),
        (8, "2024-12", "Anna", 1),
    ]


def test_export_threads(run):
    long_thread = [reply(key, 10, 1, "2024-01-01", content="") for key in range(1, 101)]
    replies = [
        reply(0, 10, None, None),
        *long_thread,
        reply(200, 12, 1, None),
        reply(201, None, 1, None),
    ]
    posts = [post(10, 1, None, content="a\nb"), post(11, 2, None)]
    assert run(
        "export_threads", users=[user(1, "Ann")], posts=posts, replies=replies
    ) == [
        (10, 0, True, "Ann", "a\nb", list(range(1, 101)), ["Ann"] * 100, [""] * 100),
        (10, 1, True, "Ann", "a\nb", [0], [None], [None]),
        (11, 0, True, None, None, [], [], []),
        (12, 0, False, None, None, [200], ["Ann"], [None]),
    ]
