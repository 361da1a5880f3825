"""Write pages as WARC files, one per partition, deduplicating large payloads.

Among pages sharing a payload of at least ``min_revisit_bytes``, the one with the highest id is a
response record and the others are revisit records that refer to it. Only hashes are shuffled to
find duplicates.

Edge cases: null HTML is an empty payload, and a null URL is written as "about:blank". Spaces and
control characters in a URL are percent-encoded. A page with a null id is always a response and is
never referenced. A duplicate row is written again as a record of the same type.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtally.llm.columns import null_to_empty
from threadtally.llm.warc.records import (
    PAGE_FIELD,
    REFERS_TO_PAGE_FIELD,
    resolve_file_system,
    serialize_record,
)
from threadtally.operators.skew import salted_join
from threadtally.sources.locations import Location
from threadtally.sources.scratch import ScratchSpace, materialize

MIN_REVISIT_BYTES = 1000

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    compress: bool = True,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Append ``(page_id, url, html)`` rows to a folder as WARC files; return ``(path, n_records)``.

    Each task writes to a hidden temporary file and renames it on completion. A failed task thus
    leaves no partial output visible to readers, and a retry overwrites only its own file.
    """
    target = Location(pages.sparkSession, folder)
    target.make_folder()
    output_dir = target.absolute()
    run_id = uuid.uuid4()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    suffix = ".warc.gz" if compress else ".warc"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        task = TaskContext.get()
        name = f"part-{task.partitionId():05d}-{run_id.hex}{suffix}"
        file_system, parent = resolve_file_system(output_dir)
        temp_path = f"{parent}/.{name}.{task.taskAttemptId()}"
        n_records = 0
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as file:
            for batch in chain([first_batch], batches):
                for page in zip(*batch.columns):
                    fields, block = _build_page_record(
                        *(value.as_py() for value in page), run_id, date
                    )
                    file.write(serialize_record(fields, block, compress))
                n_records += len(batch)
        file_system.move(temp_path, f"{parent}/{name}")
        yield pa.record_batch(
            {"path": [f"{output_dir}/{name}"], "n_records": [n_records]}
        )

    payloads = pages.select(
        "page_id",
        F.make_valid_utf8("url").alias("url"),
        null_to_empty("html").cast("binary").alias("payload"),
    ).withColumn("hash", F.sha2("payload", 256))
    with ScratchSpace(pages.sparkSession) as scratch:
        revisits = _find_revisits(payloads, min_revisit_bytes, scratch)
        records = payloads.join(revisits, ["page_id", "hash"], "left")
        records = records.select("page_id", "url", "payload", "refers_to")
        return materialize(
            records.mapInArrow(write_partition, "path string, n_records long")
        )


def _find_revisits(
    payloads: DataFrame, min_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    """Return ``(hash, page_id, refers_to)`` for the pages to write as revisit records.

    Payloads are compared by SHA-256 because SHA-1 is vulnerable to collision attacks.
    """
    large_payloads = payloads.where(F.length("payload") >= min_bytes)
    hashes = scratch.keep(large_payloads.select("page_id", "hash"))
    responses = scratch.keep(
        hashes.groupBy("hash")
        .agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n_pages"))
        .where("n_pages > 1")
        .drop("n_pages")
    )
    duplicates = salted_join(hashes, responses, "hash", spread_by="page_id")
    return scratch.keep(duplicates.where("page_id < refers_to").distinct())


def _build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    run_id: uuid.UUID,
    date: str,
) -> tuple[dict[str, object], bytes]:
    """Build a page's header fields and content block. A revisit's block is just the HTTP header."""
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()

    def make_record_id(target_page_id: int | None) -> str:
        return f"<{uuid.uuid5(run_id, f'{target_page_id} {digest}').urn}>"

    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": "about:blank" if url is None else _escape_url(url),
        "WARC-Payload-Digest": digest,
        PAGE_FIELD: page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is None:
        return fields, _HTTP_HEADER % len(payload) + payload
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(refers_to),
        REFERS_TO_PAGE_FIELD: refers_to,
    }
    return fields | revisit_fields, _HTTP_HEADER % len(payload)


def _escape_url(url: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
