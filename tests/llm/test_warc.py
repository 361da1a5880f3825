"""Test WARC round trips and the reader's handling of adversarial files. All pages are synthetic."""

import gzip
import hashlib
import io
import tracemalloc

import pytest

from tests.llm.corpus import sort_rows, make_text, collect_sorted_rows, table
from threadtally.llm.warc.reader import CorruptArchiveError, read_warc
from threadtally.llm.warc.records import serialize_record, skip_record
from threadtally.llm.warc.writer import write_warc

PAGES_SCHEMA = "page_id long, url string, html string, hash string"


def resource(block: bytes, compress: bool = False) -> bytes:
    """Serialize a resource record. Gzip uses level 0 so the block appears verbatim in the file."""
    record = serialize_record({"WARC-Type": "resource"}, block, compress=False)
    return gzip.compress(record, compresslevel=0) if compress else record


@pytest.mark.parametrize("compress", [False, True])
def test_round_trip_stores_large_duplicates_as_revisits(
    spark, tmp_path, compress, as_if_large
):
    large = "é" * 500
    small = "x" * 999
    huge = make_text(1, 100_000)
    pages = [
        (1, large, "revisit", 3),
        (1, large, "revisit", 3),
        (2, large, "revisit", 3),
        (3, large, "response", None),
        (None, large, "response", None),
        (4, small, "response", None),
        (5, small, "response", None),
        (6, None, "response", None),
        (7, huge, "response", None),
        (-8, resource(b"quoted").decode() * 50, "response", None),
    ]
    output_dir = str(tmp_path / "a b+c%20")
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        [(i, "http://a.test/x y\r\n", html) for i, html, *_ in pages],
    )
    manifest_df = write_warc(pages_df, output_dir, compress=compress)
    assert sum(file.n_records for file in manifest_df.collect()) == len(pages)

    def make_expected_row(page_id, html, record_type, refers_to):
        payload = (html or "").encode()
        stored = payload if record_type == "response" else None
        digest = hashlib.sha1(payload).hexdigest()
        return (
            record_type,
            "http://a.test/x%20y%0D%0A",
            page_id,
            refers_to,
            len(payload),
            digest,
            stored,
        )

    records_df = read_warc(spark, output_dir, block_bytes=150_000).drop(
        "path", "offset", "record_id"
    )
    assert collect_sorted_rows(records_df) == sort_rows(
        make_expected_row(*page) for page in pages
    )


def test_ignores_records_embedded_in_payloads_at_any_block_boundary(spark, tmp_path):
    expected = []
    for name, compress in (("plain.warc", False), ("packed.warc.gz", True)):
        decoy = resource(b"decoy", compress)
        # An uncompressed decoy without its trailer ends at the same offset as the enclosing
        # record, so it links into the chain of real records.
        blocks = [decoy * (n % 7) + decoy[:-4] * (n % 2) for n in range(20)] + [
            b"WARC/1.1\r\n" * 9
        ]
        (tmp_path / name).write_bytes(
            b"".join(resource(block, compress) for block in blocks)
        )
        expected += [(block,) for block in blocks]
    (tmp_path / ".draft.warc").write_bytes(b"left by a lost task")

    records_df = read_warc(spark, str(tmp_path), block_bytes=331)
    assert collect_sorted_rows(records_df.select("payload")) == sort_rows(expected)


@pytest.mark.parametrize("compressed", [False, True])
def test_skip_record_validates_large_candidate_with_bounded_memory(compressed):
    zeros = bytes(100 * 2**20)
    candidate = gzip.compress(zeros) if compressed else resource(zeros)
    stream = io.BytesIO(candidate)
    tracemalloc.start()
    try:
        is_record = skip_record(stream, len(candidate), compressed)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert is_record == (stream.tell() == len(candidate)) == (not compressed)
    assert peak_bytes < len(zeros) / 3


def test_truncated_file_raises_only_in_strict_mode(spark, tmp_path):
    first = resource(b"whole")
    # The second record is deliberately truncated, but its payload contains a complete record.
    (tmp_path / "cut.warc").write_bytes(
        first + resource(resource(b"decoy") + b"rest")[:-8]
    )
    with pytest.raises(
        CorruptArchiveError, match=f"cut.warc has no whole record at byte {len(first)}"
    ):
        read_warc(spark, str(tmp_path))
    assert collect_sorted_rows(
        read_warc(spark, str(tmp_path), strict=False).select("payload")
    ) == [(b"whole",)]
