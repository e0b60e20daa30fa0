import base64
import hashlib
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pytest
import zstandard

from demandlake.llm import queries, warc
from demandlake.llm.formats.seekable_zstd import BundleReader, BundleWriter
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    make_prose,
    read_sample_rows,
    table,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"


def test_query_returns_metadata_for_every_page(spark, sample_dir):
    expected, first_id_by_html = [], {}
    for page_id, _, html in sorted(read_sample_rows(sample_dir, "pages")):
        payload = html.encode()
        original_id = first_id_by_html.setdefault(html, page_id)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append((page_id, len(payload), digest, *type_and_ref))
    assert_same_rows(
        queries.archived_pages(spark, sample_dir).drop("record_id"), expected
    )


def test_duplicate_payloads_become_revisits_of_lowest_page_id(
    spark, folder, as_if_large
):
    # One synthetic payload and one URL attempt to inject WARC record headers.
    injection_html = "é\r\n\r\nWARC/1.1\r\n"
    large_html = make_prose(200_000, 1)
    cases = [
        ((5, "u", injection_html), ("revisit", 3, None)),
        ((None, "u", injection_html), ("revisit", 3, None)),
        ((3, "w", injection_html), ("revisit", 3, None)),
        *[
            (
                (3, "v\r\nWARC-Type: revisit", injection_html),
                ("response", None, injection_html.encode()),
            )
        ]
        * 2,
        ((7, None, None), ("response", None, b"")),
        ((8, "", ""), ("revisit", 7, None)),
        ((None, "ü", large_html), ("response", None, large_html.encode())),
    ]
    pages = table(spark, [page for page, _ in cases], PAGES_SCHEMA)
    warc.write_archive(with_conflicting_columns(pages), folder)
    records = warc.read_archive(spark, folder).collect()
    assert_same_rows(
        [
            (r.page_id, r.payload_bytes, r.record_type, r.refers_to, r.payload)
            for r in records
        ],
        [
            (page[0], len((page[2] or "").encode()), *expected)
            for page, expected in cases
        ],
    )
    response_ids = {r.record_id for r in records if r.record_type == "response"}
    assert {
        r.refers_to_record for r in records if r.record_type == "revisit"
    } <= response_ids


def test_records_can_be_fetched_by_id_and_read_by_standard_zstd_decoder(spark, folder):
    rows = [(n, f"https://example.org/{n}", make_prose(50, n % 50)) for n in range(200)]
    warc.write_archive(
        table(spark, rows, PAGES_SCHEMA),
        folder,
        min_revisit_bytes=1000,
        captured_at=datetime(2025, 1, 2, tzinfo=timezone.utc),
        frame_bytes=3000,
        bundle_bytes=5000,
    )
    index_entries = warc.read_index(spark, folder).where("page_id % 17 = 0")
    assert max(collect_sorted_rows(index_entries, "frame")) > (0,) and max(
        collect_sorted_rows(index_entries, "offset")
    ) > (0,)
    fetched = collect_sorted_rows(
        warc.fetch_records(index_entries, folder), "page_id", "url", "payload"
    )
    assert fetched == [(n, url, html.encode()) for n, url, html in rows[::17]]

    bundles = list(Path(folder).glob("bundles/*.warc.zst"))
    compressed = b"".join(map(Path.read_bytes, bundles))
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert len(bundles) > 3
    assert decompressed.count(b"WARC/1.1\r\nWARC-Type: response\r\n") == 200
    assert decompressed.count(b"WARC-Date: 2025-01-02T00:00:00Z\r\n") == 200


def test_empty_input_writes_empty_archive(spark, folder):
    warc.write_archive(table(spark, [], PAGES_SCHEMA), folder)
    assert warc.read_archive(spark, folder).collect() == []


def test_corruption_is_detected_and_other_frames_stay_readable():
    writer = BundleWriter(frame_bytes=10, level=3)
    locations = [
        writer.add(record) for record in (b"first", b"second record", b"third")
    ]
    assert locations == [(0, 0), (0, 5), (1, 0)]
    content = bytearray(writer.finish())
    content[15] ^= 1
    reader = BundleReader(pa.BufferReader(content))
    assert reader.frame(1) == b"third"
    with pytest.raises(ValueError, match="Frame 0"):
        reader.frame(0)
    with pytest.raises(ValueError, match="seek table"):
        BundleReader(pa.BufferReader(content[:-1]))
