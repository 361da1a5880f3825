"""Builders for test rows, API responses and export folders. All names and texts are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import UTC, datetime
from email.utils import format_datetime
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from threadtally.schemas import ENTITIES, FEEDS, POST, REPLY, USER

SCHEMAS = {
    **{entity.table: entity.schema for entity in ENTITIES},
    **{entity.log: entity.log_schema for entity in ENTITIES},
    **{feed.table: feed.schema for feed in FEEDS},
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(text: str | None) -> datetime | None:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return text and datetime.fromisoformat(text).replace(tzinfo=UTC)


def user(user_id: int, name: str | None, **fields: object) -> dict:
    return {**dict.fromkeys(USER.fields), "id": user_id, "display_name": name, **fields}


def post(
    post_id: int, owner_id: int | None, posted: str | None, **fields: object
) -> dict:
    base_fields = {"post_id": post_id, "owner_id": owner_id, "posted": at(posted)}
    return {**dict.fromkeys(POST.fields), **base_fields, **fields}


def reply(
    reply_id: int,
    post_id: int | None,
    user_id: int | None,
    posted: str | None,
    **fields: object,
) -> dict:
    base_fields = {
        "id": reply_id,
        "post_id": post_id,
        "user_id": user_id,
        "posted": at(posted),
    }
    return {**dict.fromkeys(REPLY.fields), **base_fields, **fields}


def as_sent(row: dict) -> dict:
    """Convert a post or reply to the API response format."""
    return {
        **row,
        "posted": row["posted"] and format_datetime(row["posted"], usegmt=True),
    }


def to_log_row(row: dict, seq: int, pos: int = 0) -> dict:
    """Convert a row to the collector log format."""
    timestamp_field = (
        {"posted": str(row["posted"].timestamp())} if row.get("posted") else {}
    )
    return {**row, **timestamp_field, "seq": seq, "pos": pos}


def page(
    seq: int, posts: Iterable[dict], users: Iterable[dict] = (), **fields: object
) -> dict:
    body = {
        "posts": list(map(as_sent, posts)),
        "post_users": {row["id"]: row for row in users},
    }
    return {"seq": seq, "body": json.dumps(body), **fields}


def thread(seq: int, replies: Iterable[dict], **fields: object) -> dict:
    return {
        "seq": seq,
        "body": json.dumps({"responses": list(map(as_sent, replies))}),
        **fields,
    }


def make_arrow_table(rows: Iterable[dict | tuple], schema: str) -> pa.Table:
    fields = dict(field.split() for field in schema.split(", "))
    records = [row if isinstance(row, dict) else dict(zip(fields, row)) for row in rows]
    return pa.Table.from_pylist(
        records, pa.schema((n, _ARROW_TYPES[t]) for n, t in fields.items())
    )


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: str
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def rows_of(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving row order, with timestamps in UTC."""
    table = (result.select(*columns) if columns else result).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def write_export(folder: Path, **tables: list[dict]) -> str:
    """Write an export folder and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        table = make_arrow_table(tables.get(name, []), schema)
        pq.write_table(table, folder / f"{name}.parquet", row_group_size=100)
    return str(folder)


def write_landing_files(folder: Path, **tables: list[dict]) -> str:
    """Add one file per given feed or log to a landing folder."""
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        (folder / name).mkdir(exist_ok=True)
        file = folder / name / uuid4().hex
        if name in (feed.table for feed in FEEDS):
            file.write_text(
                "".join(json.dumps(row, default=str) + "\n" for row in rows)
            )
        else:
            pq.write_table(make_arrow_table(rows, SCHEMAS[name]), file)
    return str(folder)
