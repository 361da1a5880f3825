"""Schemas for the three stored tables, their write logs and the two API response feeds."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from types import MappingProxyType
from typing import NamedTuple

from pyspark.sql import DataFrame

# Each ingested row has an arrival stamp: its page's sequence number and its position in the page.
# For each key, the row with the highest stamp is the current version.
ARRIVAL_FIELDS = {"seq": "bigint", "pos": "int"}
ARRIVAL_COLUMNS = tuple(ARRIVAL_FIELDS)
# Sequence numbers are only comparable within a source, so an archive orders rows by source first.
SOURCE_COLUMN = "source_no"

JSON_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Maps canonical JSON keys, such as "posts" or "post_id", to their service-specific names.
KeyMapping = Mapping[str, str]
DEFAULT_KEY_MAPPING: KeyMapping = MappingProxyType({})


def to_ddl(fields: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in fields.items())


@dataclass(frozen=True)
class Entity:
    """A stored table's definition: its schema and its key, text and author columns."""

    name: str
    table: str
    fields: Mapping[str, str]
    key: str
    text: str
    actor: str | None = None

    @property
    def schema(self) -> str:
        return to_ddl(self.fields)

    @property
    def stamped_schema(self) -> str:
        """Archive schema: the declared columns plus the arrival and source columns."""
        return to_ddl({**self.fields, **ARRIVAL_FIELDS, SOURCE_COLUMN: "int"})

    @property
    def log(self) -> str:
        """Name of the write log populated by external collectors."""
        return f"{self.name}_versions"

    @property
    def log_schema(self) -> str:
        """Write log schema. Collectors log timestamps as strings of epoch seconds."""
        type_overrides = {"posted": "string"} if "posted" in self.fields else {}
        return to_ddl({**self.fields, **type_overrides, **ARRIVAL_FIELDS})


USER = Entity(
    name="user",
    table="users",
    fields={
        "id": "bigint",
        "display_name": "string",
        "nick_name": "string",
        "gender": "int",
        "has_profile_image": "int",
        "avatar": "string",
    },
    key="id",
    text="display_name",
)

POST = Entity(
    name="post",
    table="posts",
    fields={
        "post_id": "bigint",
        "owner_id": "bigint",
        "user_id": "bigint",
        "posted": "timestamp",
        "lang": "string",
        "qualifier": "string",
        "content": "string",
        "is_unread": "int",
        "no_comments": "int",
        "post_type": "int",
    },
    key="post_id",
    text="content",
    actor="owner_id",
)

REPLY = Entity(
    name="reply",
    table="replies",
    fields={
        "id": "bigint",
        "post_id": "bigint",
        "user_id": "bigint",
        "posted": "timestamp",
        "lang": "string",
        "qualifier": "string",
        "content": "string",
    },
    key="id",
    text="content",
    actor="user_id",
)

ENTITIES = (USER, POST, REPLY)


class Tables(NamedTuple):
    """One DataFrame per entity, in the order of ``ENTITIES``."""

    users: DataFrame
    posts: DataFrame
    replies: DataFrame


@dataclass(frozen=True)
class Feed:
    """An API feed's definition: its landing schema and the JSON body keys that hold its records."""

    name: str
    schema: str
    entity: Entity
    records_key: str
    profiles_key: str | None = None

    @property
    def table(self) -> str:
        return f"{self.name}_responses"

    def spelled(self, key_mapping: KeyMapping) -> Feed:
        """Return a copy of this feed with its body keys mapped to service-specific names."""
        records, profiles = (
            key_mapping.get(key, key) for key in (self.records_key, self.profiles_key)
        )
        return replace(self, records_key=records, profiles_key=profiles)


TIMELINE_FEED = Feed(
    name="timeline",
    schema="seq bigint, fetched_at timestamp, account_id bigint, page_offset string, body string",
    entity=POST,
    records_key="posts",
    profiles_key="post_users",
)

REPLY_FEED = Feed(
    name="reply",
    schema="seq bigint, fetched_at timestamp, post_id bigint, body string",
    entity=REPLY,
    records_key="responses",
)

FEEDS = (TIMELINE_FEED, REPLY_FEED)


class Responses(NamedTuple):
    """One DataFrame per feed, in the order of ``FEEDS``."""

    timeline: DataFrame
    reply: DataFrame


# If a raw line's ``seq`` cannot be parsed, ``line`` identifies it by source file and content hash.
REJECT_SCHEMA = f"record_type string, seq bigint, pos int, reason string, line string, {SOURCE_COLUMN} int"
COUNTS_SCHEMA = "month string, username string, count bigint"
