"""Tests for parsing response bodies. The malformed bodies and records are synthetic."""

import json

from tests.builders import (
    as_sent,
    at,
    make_df,
    page,
    post,
    reply,
    rows_of,
    thread,
    user,
)
from threadtally.functions.links import extract_link_hosts
from threadtally.operators import fetch_audits, responses
from threadtally.schemas import REPLY_FEED, TIMELINE_FEED, Responses

POST = post(10, 1, "2024-02-29 12:00")
SENT = as_sent(POST)


def landed(spark, pages=(), threads=()):
    return Responses(
        make_df(spark, pages, TIMELINE_FEED.schema),
        make_df(spark, threads, REPLY_FEED.schema),
    )


def make_responses(spark, *bodies):
    return landed(
        spark, [{"seq": seq, "body": text} for seq, text in enumerate(bodies)]
    )


def body(*posts, users=None):
    return json.dumps({"posts": posts, "post_users": users})


def rejects(feeds):
    return sorted(
        rows_of(responses.reject_records(responses.validate_responses(feeds)))
    )


def test_body_must_be_single_json_object_with_required_keys(spark):
    valid = body(SENT, users={"1": user(1, "Ann")})
    invalid = [
        *(valid[:length] for length in range(len(valid))),
        *(
            None,
            "null",
            f"[{valid}]",
            f"{valid},",
            f"{valid},{valid}",
            f"{valid}]",
            f'{valid},"x":1',
        ),
        *(
            valid + suffix
            for suffix in (
                '],"x":[1',
                '],"complete":true}<html>',
                f'],"items":[{valid}',
            )
        ),
        *(
            valid.replace("null", value)
            for value in ("NaN", "01.5", "1.", "1.5.5", "+1.5", "{1.5: 1}")
        ),
        valid.replace("Ann", "A\nn"),
        valid.replace("posts", "Posts"),
        json.dumps({"posts": [SENT]}),
        json.dumps({"posts": SENT, "post_users": {}}),
    ]
    feeds = make_responses(spark, *invalid, f" {valid}\n")
    expected = [
        ("timeline_response", seq, -1, "bad_response") for seq in range(len(invalid))
    ]
    assert rejects(feeds) == expected
    assert rows_of(responses.scan_timeline(feeds.timeline), "seq") == [(len(invalid),)]
    assert rows_of(responses.scan_users(feeds.timeline), "seq") == [(len(invalid),)]


def test_record_is_rejected_with_first_matching_reason(spark):
    without_lang = {name: value for name, value in SENT.items() if name != "lang"}
    cases = [
        ({**without_lang, "Lang": "en", "post_id": None}, "missing_field"),
        *(
            (non_object, "missing_field")
            for non_object in (None, 5, [SENT], json.dumps(SENT))
        ),
        ({**SENT, "post_id": None, "owner_id": "x"}, "null_key"),
        ({**SENT, "owner_id": "x", "posted": None}, "bad_type"),
        *(
            ({**SENT, "post_type": invalid}, "bad_type")
            for invalid in (1.0, True, "", " 1", "+1", 2**31)
        ),
        ({**SENT, "post_id": 2**63}, "bad_type"),
        *(
            ({**SENT, "posted": invalid}, "bad_timestamp")
            for invalid in (None, 1709208000, "just now")
        ),
    ]
    feeds = make_responses(spark, body(*(record for record, _ in cases), SENT))
    assert rejects(feeds) == [
        ("post", 0, pos, reason) for pos, (_, reason) in enumerate(cases)
    ]
    assert rows_of(responses.scan_timeline(feeds.timeline), "pos") == [(len(cases),)]


def test_fields_are_cast_consistently_with_and_without_malformed_records(spark):
    record = {
        **SENT,
        **{
            "post_id": str(-(2**63)),
            "is_unread": "007",
            "lang": 1.0,
            "qualifier": {"a": [True]},
        },
        **{"content": ' <b>"é\U0001f600"</b>\\\n', "extra": {"post_id": 1}},
    }
    feeds = make_responses(spark, body(record), body(record, 5))
    columns = (
        "post_id",
        "is_unread",
        "lang",
        "qualifier",
        "content",
        "posted",
        "user_id",
    )
    expected = (
        -(2**63),
        7,
        "1.0",
        '{"a":[true]}',
        record["content"],
        POST["posted"],
        None,
    )
    assert rows_of(responses.scan_timeline(feeds.timeline), *columns) == [
        expected,
        expected,
    ]


def test_numbers_in_string_fields_preserve_original_formatting(spark):
    values = [
        "1.10",
        "1e3",
        "-0",
        "20240301.5",
        "1E+999",
        "123456789012345678.901",
        '{"a":[1.10]}',
    ]
    values += ["1e-3", "-2.50E-07", "-0.0", "-12"]
    content = 'not a number \\": 1.10, ' * 20_000
    record = {**SENT, "lang": "?", "content": content}
    templates = [
        body(record, *extra, users={"1": user(1, "?")}) for extra in ([], [2.5])
    ]
    feeds = make_responses(
        spark, *(text.replace('"?"', value) for text in templates for value in values)
    )
    posts = rows_of(responses.scan_timeline(feeds.timeline), "seq", "lang", "content")
    assert sorted(posts) == [
        (seq, value, content) for seq, value in enumerate(values * 2)
    ]
    users = rows_of(responses.scan_users(feeds.timeline), "seq", "display_name")
    assert sorted(users) == list(enumerate(values * 2))


def test_profiles_preserve_source_order_and_ignore_map_keys(spark):
    profiles = ", ".join(
        f'"{key}": {json.dumps(value)}'
        for key, value in [
            (9, user(1, "Ann")),
            (3, 5),
            (1, user(2, "Bo")),
            (9, user(1, "Anna")),
        ]
    )
    feeds = make_responses(spark, f'{{"post_users": {{{profiles}}}, "posts": [null]}}')
    actual = rows_of(responses.scan_users(feeds.timeline), "pos", "id", "display_name")
    assert sorted(actual) == [(0, 1, "Ann"), (2, 2, "Bo"), (3, 1, "Anna")]


def test_pages_without_profiles_are_not_rejected(spark):
    without_profiles = [
        body(SENT, users=value) for value in (None, {}, [], [user(1, "Ann")], 5, "")
    ]
    feeds = make_responses(
        spark, *without_profiles, body(users={"1": user(1, "Ann"), "2": "not checked"})
    )
    assert rejects(feeds) == []
    assert responses.scan_users(feeds.timeline).isEmpty()
    assert responses.scan_timeline(feeds.timeline).count() == len(without_profiles)


def test_long_thread_is_fully_parsed_and_deduplicated(spark):
    long_thread = thread(
        1, [reply(n, 10, 1, "2024-03-01", content="x" * 99) for n in range(20_000)]
    )
    result = responses.scan_replies(
        landed(spark, threads=[long_thread, long_thread]).reply
    )
    assert sorted(rows_of(result, "pos", "id")) == [(i, i) for i in range(20_000)]


def test_oversized_string_or_number_does_not_invalidate_body(spark):
    length = 21_000_000
    feeds = make_responses(
        spark, body({**SENT, "content": "x" * length}, {**SENT, "owner_id": 10**3_000})
    )
    result = responses.scan_timeline(feeds.timeline).selectExpr("length(content)")
    assert rows_of(result) == [(length,)]
    assert rejects(feeds) == [("post", 0, 1, "bad_type")]


def test_thread_needs_refetch_until_valid_response_follows_latest_delivery(spark):
    posts = [post(post_id, 1, "2024-01-01") for post_id in (1, 2, 3, 4)]
    threads = [
        {"seq": 11, "post_id": 2, "body": "<html>"},
        thread(5, [], post_id=3),
        {"seq": 12, "post_id": 3, "body": None},
        thread(13, [], post_id=4),
    ]
    to_refetch = fetch_audits.find_posts_to_refetch(
        landed(spark, [page(1, posts), page(10, posts)], threads * 2)
    )
    assert sorted(rows_of(to_refetch)) == [
        (1, 10, 0, "never_asked"),
        (2, 10, 1, "failed"),
        (3, 10, 2, "stale"),
    ]


def test_pagination_audit_links_across_empty_pages(spark, as_if_large):
    first_page_end = "2024-02-29T12:00:00"
    pages = [
        page(1, [POST], account_id=1),
        page(2, [], account_id=1, page_offset=first_page_end),
        page(3, [post(9, 1, "2024-01-01")], account_id=1, page_offset=first_page_end),
        page(4, [], account_id=1, page_offset=first_page_end),
        page(5, [], account_id=2, page_offset=first_page_end),
    ]
    audit = fetch_audits.audit_pagination(landed(spark, pages).timeline).orderBy("seq")
    assert rows_of(audit, "status", "oldest") == [
        ("start", POST["posted"]),
        ("linked", None),
        ("linked", at("2024-01-01")),
        ("broken", None),
        ("resumed", None),
    ]


def test_host_match_does_not_consume_next_link(spark):
    html_df = make_df(
        spark, [('<a href="http://href="https://b.test/x">',)], "content string"
    )
    assert rows_of(html_df.select(extract_link_hosts("content"))) == [
        (["href", "b.test"],)
    ]
