"""Tests for reading and writing WARC archives, using synthetic pages and deliberately corrupted archives."""

import io
import random
import tracemalloc
from pathlib import Path

import pytest
import zstandard

from jobloom.llm.expected_sql import PAGE_ARCHIVE_RECORDS_SQL
from jobloom.llm.jobs import page_archive_records
from jobloom.llm.warc import list_archives, read_archives, restore_pages, write_archives
from jobloom.llm.warc_format import (
    DICTIONARY_FRAME_MAGIC,
    format_record,
    read_archive,
    start_archive,
)
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, with_conflicting_columns

HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:example:1>",
    "WARC-Date": "2026-01-01T00:00:00Z",
    "WARC-Target-URI": "http://example.org/",
}
RECORDS = [format_record(HEADERS, prose(seed, 150).encode()) for seed in range(100)]


def pages(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def read(data):
    return [
        record_or_error
        for _, record_or_error in read_archive(
            io.BufferedReader(io.BytesIO(data)), len(data)
        )
    ]


def test_edge_case_pages_match_reference_sql(spark, out_dir):
    large_html, small_html = "é" * 500, "x" * 999
    htmls = [
        *EDGE_CASE_TEXTS,
        large_html,
        large_html,
        large_html,
        small_html,
        small_html,
        "\r\n\r\nWARC/1.1\r\n\r\n",
        prose(1, 200_000),
    ]
    rows = [(n, f"http://example.org/{n}", html) for n, html in enumerate(htmls)]
    rows += [
        (None, None, large_html),
        (-5, "a\r\nWARC-Type: x", large_html),
        rows[13],
        rows[12],
        (None, "", "y" * 2000),
    ]
    pages(spark, rows).write.parquet(f"{out_dir}/pages.parquet")
    assert_matches_sql(
        page_archive_records(spark, out_dir), PAGE_ARCHIVE_RECORDS_SQL, out_dir
    )


def test_sample_data_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        page_archive_records(spark, sample_dir), PAGE_ARCHIVE_RECORDS_SQL, sample_dir
    )


def test_pages_round_trip_with_duplicate_payloads(spark, out_dir, nothing_fits):
    rows = [
        (n, f"http://example.org/{n}", prose(n if n % 3 else 0, 300))
        for n in range(900)
    ]
    manifest_df = write_archives(
        pages(spark, rows), f"{out_dir}/a b", archive_bytes=100_000
    )
    archives = list(Path(out_dir).rglob("*.warc.zst"))
    assert len(archives) == manifest_df.count() > 4
    assert any(
        path.read_bytes().startswith(DICTIONARY_FRAME_MAGIC) for path in archives
    )
    records_df = read_archives(list_archives(spark, out_dir))
    assert collect_sorted_rows(records_df.groupBy("refers_to").count()) == [
        (None, 601),
        (897, 299),
    ]
    assert collect_sorted_rows(restore_pages(records_df)) == rows


def test_empty_table(spark, out_dir):
    assert read_archives(write_archives(pages(spark, []), out_dir)).collect() == []


def test_decoding_requires_compressed_or_uncompressed_dictionary():
    dictionary_frame, compressor = start_archive(RECORDS, 3)
    raw_dictionary = zstandard.decompress(dictionary_frame[8:])
    skippable_frame = b"\x50\x2a\x4d\x18\x02\x00\x00\x00hi"
    body = skippable_frame.join(map(compressor.compress, RECORDS[:2]))
    for prefix in (
        dictionary_frame,
        DICTIONARY_FRAME_MAGIC
        + len(raw_dictionary).to_bytes(4, "little")
        + raw_dictionary,
    ):
        assert [record.payload.decode() for record in read(prefix + body)] == [
            prose(0, 150),
            prose(1, 150),
        ]
    assert all(isinstance(record_or_error, str) for record_or_error in read(body))
    assert read(dictionary_frame[:-9]) == [
        "unreadable dictionary: the file ends inside it"
    ]


@pytest.mark.parametrize(
    "old, new, error",
    [
        (b"WARC/1.1", b"WARC/9.9", "no WARC version line"),
        (b"WARC-Date: 2026", b"WARC-Date: soon", "malformed warc-date"),
        (b"WARC-Target-URI", b"Other", "missing header warc-target-uri"),
        (b"WARC-Type:", b"WARC-Type", "malformed header line"),
        (
            b"Content-Length: 5",
            b"Content-Length: 4",
            "content-length is 4 but the block has 5 bytes",
        ),
        (b"hello", b"jello", "warc-block-digest does not match"),
        (b"hello\r\n\r\n", b"hello", "no blank lines after the block"),
    ],
)
def test_reports_invalid_record_and_continues_reading(old, new, error):
    record = format_record(HEADERS, b"hello")
    actual_error, valid_record = read(
        zstandard.compress(record.replace(old, new)) + zstandard.compress(record)
    )
    assert (actual_error, valid_record.payload) == (error, b"hello")


def test_resumes_after_corrupt_frame_and_reports_truncation():
    dictionary_frame, compressor = start_archive(RECORDS, 3)
    first, second, third = map(compressor.compress, RECORDS[:3])
    corruption_error, valid_record, truncation_error = read(
        dictionary_frame + first[:40] + bytes(20) + first[60:] + second + third[:-7]
    )
    assert isinstance(corruption_error, str) and valid_record.payload.decode() == prose(
        1, 150
    )
    assert truncation_error == "the file ends inside a frame"


def test_frame_exceeding_content_length_is_not_fully_decompressed():
    compressor = zstandard.ZstdCompressor().compressobj()
    decompression_bomb = b"".join(
        [
            *map(compressor.compress, [RECORDS[0], *[bytes(1 << 20)] * 1024]),
            compressor.flush(),
        ]
    )
    tracemalloc.start()
    error, valid_record = read(decompression_bomb + zstandard.compress(RECORDS[1]))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (error, valid_record.payload.decode()) == (
        "the frame holds more than its content-length",
        prose(1, 150),
    )
    assert peak_bytes < 256 << 20


def test_reads_large_record_with_correct_content_length():
    (record,) = read(zstandard.compress(format_record(HEADERS, bytes(40 << 20))))
    assert record.payload == bytes(40 << 20)


@pytest.mark.parametrize("split_bytes", [2_500, 20_000])
def test_split_reads_match_sequential_read(spark, tmp_path, split_bytes):
    dictionary_frame, compressor = start_archive(RECORDS, 3)
    random_bytes = random.Random(0).randbytes
    inner_frames = list(map(zstandard.compress, RECORDS[:20]))
    outer_frame = compressor.compress(
        format_record(
            HEADERS, random_bytes(20_000) + b"".join(inner_frames) + random_bytes(9_000)
        )
    )
    assert any(frame in outer_frame for frame in inner_frames)
    frames = list(map(compressor.compress, RECORDS))
    data = b"".join(
        [
            dictionary_frame,
            *frames[:30],
            outer_frame,
            *frames[30:60],
            random_bytes(6_000),
            *frames[60:],
        ]
    )[:-5]
    for name, content in {
        "whole": data,
        "empty": b"",
        "cut": dictionary_frame[:-9],
    }.items():
        (tmp_path / name).write_bytes(content)
    uris = [
        (None,),
        *((path.as_uri(),) for path in [*tmp_path.iterdir(), tmp_path / "whole"]),
    ]
    records_df = read_archives(
        spark.createDataFrame(uris, "file string"), split_bytes=split_bytes
    )
    rows = collect_sorted_rows(
        records_df.selectExpr("offset", "error", "payload", "spark_partition_id()")
    )
    expected = [
        (
            (offset, record_or_error, None)
            if isinstance(record_or_error, str)
            else (offset, None, record_or_error.payload)
        )
        for offset, record_or_error in read_archive(
            io.BufferedReader(io.BytesIO(data)), len(data)
        )
    ]
    assert [row[:3] for row in rows] == [
        (0, "unreadable dictionary: the file ends inside it", None),
        *expected,
    ]
    assert len(expected) == 102 and len({row[3] for row in rows}) > 2
