"""Read WARC files in parallel blocks by verifying the chain of record boundaries.

A task that starts in the middle of a file cannot distinguish a real record from one embedded in a
payload, such as a nested archive. Reading therefore takes three steps:

1. Each block emits the offset of every well-formed record, along with the offset of its successor.
2. Pointer jumping keeps the candidates reachable from offset 0. It runs within each block first,
   then across blocks using joins, in log2(blocks of the largest file) iterations over about one
   row per block.
3. Each verified byte range is parsed in the task that consumes it. Payloads are never shuffled.

Input files are ``*.warc``, or ``*.warc.gz`` with one gzip member per record. A folder with no such
files yields no rows. Records are not deduplicated.
"""

from __future__ import annotations

import base64
import hashlib
import io
import math
import re
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadtally.functions.numbers import null_to_zero
from threadtally.llm.arrays import find_chain_ends
from threadtally.llm.warc.records import (
    BLANK_LINE,
    GZIP_MAGIC,
    PAGE_FIELD,
    PLAIN_MAGIC,
    REFERS_TO_PAGE_FIELD,
    Record,
    resolve_file_system,
    read_header_fields,
    read_record,
    skip_record,
    parse_int64,
)
from threadtally.sources.scratch import ScratchSpace, materialize

BLOCK_BYTES = 4 * 2**20
BLOCKS_PER_TASK = 32

_RECORD_SCHEMA = (
    "path string, offset long, record_type string, record_id string, url string, page_id long, "
    "refers_to long, payload_bytes long, payload_digest string, payload binary"
)


class CorruptArchiveError(ValueError):
    """Raised when the chain of valid records stops before the end of the file."""


def read_warc(
    spark: SparkSession,
    folder: str,
    *,
    strict: bool = True,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read the WARC files in ``folder`` into a DataFrame with one row per record.

    The columns are ``path, offset, record_type, record_id, url, page_id, refers_to,
    payload_bytes, payload_digest, payload``. The payload of an HTTP message is its body, and the
    digest is its hex SHA-1. A revisit has a null payload; its size and digest come from its headers.

    A truncated or corrupt file raises ``CorruptArchiveError``. With ``strict=False``, the records
    before the corruption are returned instead.
    """
    with ScratchSpace(spark) as scratch:
        files = scratch.keep(_list_files(spark, folder))
        n_blocks = F.ceil(F.col("file_bytes") / block_bytes)
        total_blocks, max_blocks = files.agg(
            null_to_zero(F.sum(n_blocks)), null_to_zero(F.max(n_blocks))
        ).first()
        min_tasks = min(total_blocks, spark.sparkContext.defaultParallelism)
        n_tasks = max(math.ceil(total_blocks / BLOCKS_PER_TASK), min_tasks, 1)

        starts = F.sequence(F.lit(0), F.col("file_bytes") - 1, F.lit(block_bytes))
        blocks = files.withColumn("start", F.explode(starts)).repartition(n_tasks)
        blocks = blocks.withColumn("end", F.col("start") + block_bytes)
        candidates = scratch.keep(
            blocks.mapInArrow(
                _find_candidates, "path string, offset long, next long, exit long"
            )
        )
        reachable = _find_reachable_ranges(
            candidates, max(max_blocks - 1, 0).bit_length(), scratch
        )
        byte_ranges = materialize(files.join(reachable, "path"))
        if strict:
            _validate_chain_ends(files, byte_ranges)

    schema = StructType.fromDDL(_RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stream, path, file_bytes, start, end in _open_file_ranges(batches):
            stream.seek(start)
            rows = []
            while (offset := stream.tell()) < end:
                record = read_record(stream, file_bytes, path.endswith(".gz"))
                rows.append(
                    {"path": path, "offset": offset, **_extract_record_fields(record)}
                )
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return byte_ranges.repartition(n_tasks).mapInArrow(read_ranges, schema)


def _list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List non-empty WARC files as ``(path, file_bytes)`` without reading their contents."""
    listing = spark.read.load(
        folder,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    decoded_path = F.url_decode(
        F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
    )
    sizes = listing.select(
        decoded_path.alias("path"), F.col("length").alias("file_bytes")
    )
    return sizes.where("file_bytes > 0")


def _open_file_ranges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[BinaryIO, str, int, int, int]]:
    """Open each row's file and yield ``(stream, path, file_bytes, start, end)``."""
    for batch in batches:
        for path, *bounds in zip(*batch.to_pydict().values()):
            file_system, fs_path = resolve_file_system(path)
            with io.BufferedReader(
                file_system.open_input_file(fs_path), 2**20
            ) as stream:
                yield stream, path, *bounds


def _find_candidates(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each candidate's ``offset``, ``next`` offset and chain's ``exit`` from the block."""
    for stream, path, file_bytes, start, end in _open_file_ranges(blocks):
        compressed = path.endswith(".gz")
        magic = GZIP_MAGIC if compressed else PLAIN_MAGIC
        stream.seek(start)
        links = []
        for match in re.finditer(
            re.escape(magic), stream.read(end - start + len(magic) - 1)
        ):
            stream.seek(start + match.start())
            if skip_record(stream, file_bytes, compressed):
                links.append((start + match.start(), stream.tell()))
        if links:
            offsets, successors = np.array(links).T
            has_next_in_block = np.isin(successors, offsets)
            pointers = np.searchsorted(
                offsets, np.where(has_next_in_block, successors, offsets)
            )
            exits = successors[find_chain_ends(pointers)]
            paths = pa.repeat(path, len(links))
            yield pa.record_batch(
                {"path": paths, "offset": offsets, "next": successors, "exit": exits}
            )


def _find_reachable_ranges(
    candidates: DataFrame, n_steps: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the ``(path, start, end)`` byte ranges reachable from offset 0, one per visited block.

    Uses pointer jumping: in each step, reached nodes mark their target and every pointer doubles
    its span.
    """
    is_first = F.col("offset") == 0
    entry_offsets = F.array_compact(F.array("exit", F.when(is_first, F.col("offset"))))
    entry_points = candidates.select(
        "path", F.explode(entry_offsets).alias("offset")
    ).distinct()
    nodes = candidates.join(entry_points, ["path", "offset"], "left_semi").select(
        "path", "offset", "exit", F.col("exit").alias("jump"), is_first.alias("reached")
    )
    for _ in range(n_steps):
        nodes = scratch.keep(nodes)
        targets = nodes.where("reached").selectExpr(
            "path", "jump AS offset", "true AS marked"
        )
        next_jumps = nodes.selectExpr("path", "offset AS jump", "jump AS further")
        nodes = (
            nodes.join(targets, ["path", "offset"], "left")
            .join(next_jumps, ["path", "jump"], "left")
            .withColumn("reached", F.col("reached") | F.isnotnull("marked"))
            .select("path", "offset", "exit", F.col("further").alias("jump"), "reached")
        )
    return nodes.where("reached").selectExpr("path", "offset AS start", "exit AS end")


def _validate_chain_ends(files: DataFrame, byte_ranges: DataFrame) -> None:
    ends = byte_ranges.groupBy("path").agg(F.max("end").alias("end"))
    chains = files.join(ends, "path", "left").fillna(0, "end")
    if corrupt := chains.where("end < file_bytes").orderBy("path").first():
        raise CorruptArchiveError(
            f"{corrupt.path} has no whole record at byte {corrupt.end}"
        )


def _extract_record_fields(record: Record) -> dict[str, object]:
    fields = record.fields
    payload = record.block
    raw_http_headers = b""
    if fields.get("content-type", "").startswith("application/http"):
        header, _, payload = record.block.partition(BLANK_LINE)
        raw_http_headers = header.partition(b"\r\n")[2]
    size = len(payload)
    digest = hashlib.sha1(payload).hexdigest()
    if fields.get("warc-type") == "revisit":
        http_headers = (
            read_header_fields(io.BytesIO(raw_http_headers + BLANK_LINE)) or {}
        )
        payload = None
        size = parse_int64(http_headers.get("content-length"))
        digest = _hex_digest(fields.get("warc-payload-digest", ""))
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "page_id": parse_int64(fields.get(PAGE_FIELD.lower())),
        "refers_to": parse_int64(fields.get(REFERS_TO_PAGE_FIELD.lower())),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _hex_digest(digest_field: str) -> str | None:
    """Normalize a SHA-1 field to hex, or return None if invalid. Crawlers write base32 or hex."""
    if match := re.fullmatch(
        "SHA1:(?:([A-Z2-7]{32})|([0-9A-F]{40}))", digest_field.upper()
    ):
        return base64.b32decode(match[1]).hex() if match[1] else match[2].lower()
    return None
