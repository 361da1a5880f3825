"""Serialize and parse WARC 1.1 records (ISO 28500), uncompressed or as one gzip member each."""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from pyarrow import fs

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
# Extension fields: the record's own page id, and the page id that a revisit refers to.
PAGE_FIELD = "WARC-Page-ID"
REFERS_TO_PAGE_FIELD = "WARC-Refers-To-Page-ID"

_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_GZIP_WBITS = zlib.MAX_WBITS | 16
_COMPRESSION_LEVEL = 3
_INFLATE_CHUNK_BYTES = 8192


class Record(NamedTuple):
    """A record's header fields, keyed by lowercased name, and its content block."""

    fields: dict[str, str]
    block: bytes


def resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute Hadoop path to a PyArrow file system and path for use on executors."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", quote(path, safe="/:@")))


def serialize_record(
    fields: Mapping[str, object], block: bytes, compress: bool
) -> bytes:
    """Serialize a complete record, omitting fields whose value is None."""
    lines = (
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}"
    record = header.encode() + BLANK_LINE + block + BLANK_LINE
    return (
        zlib.compress(record, _COMPRESSION_LEVEL, _GZIP_WBITS) if compress else record
    )


def read_record(stream: BinaryIO, file_bytes: int, compressed: bool) -> Record | None:
    """Read and advance past the record at the current position, or return None if there is none."""
    if not compressed:
        return _read_uncompressed_record(stream, file_bytes)
    member = _decompress_gzip_member(stream)
    content = io.BytesIO(member)
    record = _read_uncompressed_record(content, len(member))
    return record if content.tell() == len(member) else None


def skip_record(stream: BinaryIO, file_bytes: int, compressed: bool) -> bool:
    """Advance past the record at the current position and return whether one was found.

    Uncompressed content blocks are not read, since a header embedded in a payload can declare a
    length that spans the rest of the file.
    """
    parsed = (
        read_record(stream, file_bytes, True)
        if compressed
        else _read_frame(stream, file_bytes)
    )
    return parsed is not None


def read_header_fields(stream: BinaryIO) -> dict[str, str] | None:
    """Parse ``Name: value`` lines up to a blank line. Return None if a line is malformed."""
    fields, name = {}, None
    while (line := stream.readline().decode(errors="replace")) != "\r\n":
        if name and line.startswith((" ", "\t")):
            fields[name] += " " + line.strip()
            continue
        name, colon, value = line.partition(":")
        if not colon:
            return None
        name = name.lower()
        fields[name] = value.strip(" \t\r\n")
    return fields


def parse_int64(text: str | None) -> int | None:
    """Parse a signed 64-bit integer. Return None if it is missing, malformed or out of range."""
    is_number = text is not None and re.fullmatch(r"-?[0-9]{1,19}", text)
    return int(text) if is_number and -(2**63) <= int(text) < 2**63 else None


def _read_uncompressed_record(stream: BinaryIO, file_bytes: int) -> Record | None:
    if not (frame := _read_frame(stream, file_bytes)):
        return None
    fields, start, length = frame
    stream.seek(start)
    return Record(fields, stream.read(length + len(BLANK_LINE))[:length])


def _read_frame(
    stream: BinaryIO, file_bytes: int
) -> tuple[dict[str, str], int, int] | None:
    """Return an uncompressed record's fields, block offset and length without reading the block."""
    if not _VERSION_LINE.fullmatch(stream.read(len(b"WARC/1.1\r\n"))):
        return None
    fields = read_header_fields(stream) or {}
    start = stream.tell()
    length = parse_int64(fields.get("content-length"))
    if length is None or not 0 <= length <= file_bytes - start:
        return None
    stream.seek(start + length)
    return (
        (fields, start, length) if stream.read(len(BLANK_LINE)) == BLANK_LINE else None
    )


def _decompress_gzip_member(stream: BinaryIO) -> bytes:
    """Decompress the gzip member at the current position; return empty bytes if it is corrupt.

    Exits early if the content does not start with the WARC magic bytes, as in an archived download.
    """
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    try:
        while not decompressor.eof and (chunk := stream.read(_INFLATE_CHUNK_BYTES)):
            content += decompressor.decompress(chunk)
            if not PLAIN_MAGIC.startswith(content[: len(PLAIN_MAGIC)]):
                return b""
    except zlib.error:
        return b""
    stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return bytes(content) if decompressor.eof else b""
