"""Generate a small export covering the edge cases that the schemas allow.

All data is synthetic, including the deliberately malformed response bodies. The data is skewed:
one user, one thread, one name, one log key and one duplicated row each account for about a third
of their table. It also includes extreme ids, nulls in every nullable column, ties, fractional
seconds and timestamps before 1970.
"""

from __future__ import annotations

import json
from datetime import timedelta
from random import Random

from tests.builders import to_log_row, as_sent, at

USER_IDS = [7, 0, -1, -(2**63), 2**63 - 1, 2**53 + 1, *range(100, 125)]
POST_IDS = [9, 0, -4, -(2**63), 2**63 - 1, 202068636000000, *range(1000, 1320)]
EDGE_CASE_NAMES = [
    "Zuvi",
    "zuvi",
    "Zuvi ",
    "Q.X.",
    "month",
    "null",
    "",
    " ",
    "a`b",
    "two\nlines",
    None,
]
# The NFC and NFD forms of one letter, and two characters that sort differently in UTF-8 and UTF-16.
UNICODE_NAMES = ["é", "é", "～", "\U0001f600"]
NAMES = EDGE_CASE_NAMES + UNICODE_NAMES + [f"name {i}" for i in range(25)]
TEXTS = [
    None,
    "",
    "plain",
    '{"id": 1}',
    'a "quote" \\ \U0001f600',
    '<img src="https://img.test/x">',
    '<a href="https://WWW.Site.test:80/a">x</a> <a href="http://www.site.test">',
    '<a href="https:///"> <a href="/up"> <a HREF="http://no.test"> <a href="http://a-b.test_c">',
]
TIMESTAMPS = [
    "2021-12-31 23:59:59",
    "2022-01-01",
    "2022-02-14 12:00",
    "2022-03-31 13:00",
    "2022-09-24 14:10",
    "2023-05-31 14:00",
    "2023-06-30 23:30",
    "2024-01-01",
    "2024-02-29 12:00",
    "2024-03-31 23:30",
    "2024-05-31 23:59:59",
    "2024-06-01",
    "2025-01-01",
]
SECONDS_PER_DAY = 86_400
GAPS_SECONDS = [
    0,
    0,
    0,
    0.25,
    1,
    1799,
    1800,
    1800.5,
    1801,
    3600,
    SECONDS_PER_DAY,
    SECONDS_PER_DAY + 0.5,
    7 * SECONDS_PER_DAY,
    30 * SECONDS_PER_DAY,
]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[]",
    "7",
    "<html>",
    '{"error_text": "busy"}',
    '{"posts": [], "responses": 1}',
    '{"posts": "[]", "post_users": {}, "responses": "[]"}',
    '[{"posts": [], "post_users": {}, "responses": []}]',
    "{'posts': [], 'post_users': {}, 'responses': []}",
]
EDGE_CASE_NUMBERS = ["12", "-3", "007", " 5", "+5", "5\n", "", 1.0, 2.5, 2**31, 2**63]
EDGE_CASE_TIMES = [
    "Fri, 30 Feb 2024 12:00:00 GMT",
    "Mon, 1 Mar 2024 12:00:00 UTC",
    "Fri, 01 Mar 2024 12:00:00 +0200",
]
EDGE_CASE_VALUES = [None, True, [1], {"a": 1}, *EDGE_CASE_NUMBERS, *EDGE_CASE_TIMES]
EDGE_CASE_EPOCHS = [
    None,
    "",
    "nan",
    "n/a",
    "0",
    "999999999.9",
    "1e9",
    "-5",
    "17.",
    "12345678901",
    "5\n",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _RecordGenerator(seed)
    pre_epoch_reply = {
        **generator.reply(),
        "id": 900,
        "user_id": 555,
        "posted": at("1969-12-31 23:59:59.5"),
    }
    posts = [{**generator.post(), "post_id": post_id} for post_id in POST_IDS[:-20]]
    return {
        "users": [{**generator.user(), "id": user_id} for user_id in USER_IDS[:-3]],
        "posts": [
            row
            for row in posts
            if not row["posted"] or row["posted"] > at("2022-02-01")
        ],
        "replies": [
            {**generator.reply(), "id": reply_id} for reply_id in range(-5, 900)
        ]
        + [pre_epoch_reply],
        "user_versions": generator.log(generator.user),
        "post_versions": generator.log(generator.post),
        "reply_versions": generator.log(generator.reply),
        "timeline_responses": generator.with_copies(
            [generator.page(seq) for seq in range(0, 240, 2)]
        ),
        "reply_responses": generator.with_copies(
            [generator.thread(seq) for seq in range(1, 240, 2)]
        ),
    }


class _RecordGenerator(Random):
    def skewed(self, values: list) -> object:
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def or_null(self, value: object) -> object:
        return None if self.random() < 0.08 else value

    def moment(self) -> object:
        return self.or_null(
            at(self.choice(TIMESTAMPS)) + timedelta(seconds=self.choice(GAPS_SECONDS))
        )

    def actor(self) -> object:
        return self.or_null(self.skewed(USER_IDS))

    def user(self) -> dict:
        return {
            "id": self.skewed(USER_IDS),
            "display_name": self.skewed(NAMES),
            "nick_name": self.choice(NAMES),
            "gender": self.or_null(-(2**31)),
            "has_profile_image": self.or_null(1),
            "avatar": self.choice([None, "15"]),
        }

    def message(self) -> dict:
        return {
            "user_id": self.actor(),
            "posted": self.moment(),
            "lang": self.choice(["en", "EN", "", None]),
            "qualifier": self.choice(["asks", "", None]),
            "content": self.choice(TEXTS),
        }

    def post(self) -> dict:
        codes = {
            name: self.or_null(0) for name in ("is_unread", "no_comments", "post_type")
        }
        ids = {"post_id": self.skewed(POST_IDS), "owner_id": self.actor()}
        return {**ids, **self.message(), **codes}

    def reply(self) -> dict:
        parent_id = self.or_null(self.skewed(POST_IDS))
        return {
            "id": self.skewed(range(950, 800, -1)),
            "post_id": parent_id,
            **self.message(),
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + [self.choice(rows)] * (len(rows) // 2) + self.sample(rows, 10)
        self.shuffle(rows)
        return rows

    def log(self, make_row) -> list[dict]:
        rows, row = [], make_row()
        for seq in (-3, *range(0, 300, 10), 2**63 - 1):
            for pos in range(self.randrange(20)):
                row = row if self.random() < 0.2 else make_row()
                rows.append(to_log_row(row, seq, pos))
                if "posted" in row and self.random() < 0.1:
                    rows[-1]["posted"] = self.choice(EDGE_CASE_EPOCHS)
        return self.with_copies(rows)

    def records(self, make_record) -> list:
        records = [make_record() for _ in range(self.choice([0, 1, 4, 9]))]
        for index, record in enumerate(records):
            field = self.choice(list(record))
            random_value = self.random()
            if random_value < 0.2:
                record[field] = self.choice(EDGE_CASE_VALUES)
            elif random_value < 0.25:
                record[field.upper()] = record.pop(field)
            elif random_value < 0.35:
                record[self.choice(["extra", "a.b", ""])] = self.choice(
                    [None, {"posted": "inner"}]
                )
            elif random_value < 0.42:
                records[index] = self.choice(
                    [None, 5, "", {}, [record], json.dumps(record)]
                )
        return records

    def body(self, payload: dict) -> str | None:
        text = json.dumps(
            payload, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 1])
        )
        corrupted_bodies = [
            text[:-1],
            text[: self.randrange(len(text))],
            f"{text}}}",
            f"{text} x",
            text * 2,
        ]
        return (
            text
            if self.random() < 0.75
            else self.choice(corrupted_bodies + MALFORMED_BODIES)
        )

    def page(self, seq: int) -> dict:
        users = {
            str(9 - index): record
            for index, record in enumerate(self.records(self.user))
        }
        if self.random() < 0.2:
            users = self.choice([None, [], list(users.values()), "", json.dumps(users)])
        posts = self.records(lambda: as_sent(self.post()))
        return {
            "seq": seq,
            "fetched_at": self.moment(),
            "account_id": self.or_null(self.skewed(USER_IDS)),
            "page_offset": self.choice(
                [None, "", "2021-12-31T23:59:59", "2022-01-01T00:00:00"]
            ),
            "body": self.body({"posts": posts, "post_users": users}),
        }

    def thread(self, seq: int) -> dict:
        return {
            "seq": seq,
            "fetched_at": self.moment(),
            "post_id": self.or_null(self.skewed(POST_IDS)),
            "body": self.body(
                {"responses": self.records(lambda: as_sent(self.reply()))}
            ),
        }
