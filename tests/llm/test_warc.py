"""Tests for lossless WARC round trips, revisit records against reference SQL, and frame layout."""

from __future__ import annotations

import io
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pytest
import zstandard

from airshed.llm import queries, warc, warc_format
from tests.helpers import assert_same_table, collect_records
from tests.llm.corpus import EDGE_CASE_TEXTS, make_page_df, generate_text, run_sql

# The last payload mimics a record boundary, and the last URL simulates header injection.
PAYLOADS = [
    *EDGE_CASE_TEXTS,
    "é" * 500,
    "x" * 999,
    generate_text("long", 200_000),
    "\r\n\r\nWARC/1.1\r\n",
]
URLS = ["https://a.example/", None, "https://a.example/ é\r\nWARC-Type: revisit"]


def test_round_trip_preserves_pages_and_matches_reference_sql(spark, lake):
    rows = [(n - 3, URLS[n % 3], html) for n, html in enumerate(PAYLOADS * 3)]
    pages_df = make_page_df(
        spark, [*rows, rows[-3], rows[7], (None, None, "é" * 500), (None, "", "alone")]
    )
    warc.write_archives(pages_df, lake.root, file_bytes=2000)
    stored_df = warc.read_archives(lake.root)

    expected = run_sql(
        queries.get_reference_sql("warc_round_trip"), pages=pages_df.toArrow()
    )
    assert_same_table(stored_df.drop("url", "payload"), expected)
    assert "revisit" in expected["record_type"].to_pylist()
    assert Counter(
        (row.page_id, row.html) for row in warc.restore_pages(stored_df).collect()
    ) == Counter((row.page_id, row.html or "") for row in pages_df.collect())


def test_query_matches_reference_sql(spark, small_data):
    pages = queries.read_table(spark, small_data, "pages").toArrow()
    expected = run_sql(queries.get_reference_sql("warc_round_trip"), pages=pages)
    assert_same_table(queries.warc_round_trip(spark, small_data), expected)


def test_each_record_is_an_independent_frame_using_shared_dictionary(spark, lake):
    template = generate_text("template", 150)
    pages_df = make_page_df(
        spark, [(n, URLS[0], template + generate_text(n, 20)) for n in range(200)]
    )
    captured_at = datetime(2024, 5, 6, tzinfo=UTC)
    (archive,) = collect_records(
        warc.write_archives(pages_df.coalesce(1), lake.root, captured_at)
    )
    stream = io.BytesIO(Path(lake.root.path, archive["file"]).read_bytes())
    assert stream.getvalue().startswith(bytes.fromhex("5d2a4d18"))

    decompressor = warc_format.open_archive(stream)
    remaining = stream.read()
    frames = []
    while remaining:
        header = zstandard.get_frame_parameters(remaining)
        frame_decoder = decompressor.decompressobj()
        frames.append(frame_decoder.decompress(remaining))
        remaining = frame_decoder.unused_data
        assert (
            header.has_checksum
            and header.dict_id
            and header.content_size == len(frames[-1])
        )
    assert len(frames) == archive["n_records"] == 200
    assert all(
        frame.count(b"WARC-Date: 2024-05-06T00:00:00Z\r\n") == 1 for frame in frames
    )
    assert (
        archive["n_bytes"] < sum(len(zstandard.compress(frame)) for frame in frames) / 2
    )


def test_rejects_payload_with_digest_mismatch():
    record = warc_format.build_page_record(
        1, None, b"altered", "00" * 20, None, "2024-05-06T00:00:00Z"
    )
    stream = io.BytesIO()
    stream.write(warc_format.begin_archive(stream, [record], 3).compress(record))
    with pytest.raises(ValueError, match="damaged"):
        list(warc_format.read_pages(io.BytesIO(stream.getvalue())))


def test_empty_input_writes_no_archives(spark, lake):
    assert warc.write_archives(make_page_df(spark, []), lake.root).collect() == []
    assert warc.read_archives(lake.root).collect() == []
