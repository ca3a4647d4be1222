"""Read and write web pages as Zstandard WARC archives, deduplicating payloads with revisit records."""

import hashlib
import io
import itertools
import re
import uuid
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobloom.llm.columns import or_empty
from jobloom.llm.storage import attempt_file, repartition_per_row, open_file, stored
from jobloom.llm.warc_format import (
    CorruptRecordError,
    WarcRecord,
    format_record,
    parse_digest,
    read_archive,
    format_sha1_digest,
    start_archive,
    scan_frame_bounds,
)
from jobloom.operators.joins import lookup_join, adaptive_lookup_join
from jobloom.session import materialize
from jobloom.sources.files import qualify_path

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"

_RECORDS_SCHEMA = (
    "file string, offset long, error string, record_type string, record_id string, date string, url string, "
    "page_id long, refers_to long, payload_bytes long, payload_digest string, payload binary"
)
_RANGES_SCHEMA = "file string, start long, stop long"
_DECLARED_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d{1,18})[ \t\r]*$")
_SAMPLE_BYTES = 1 << 20
_BUFFER_BYTES = 4 << 20
_BATCH_BYTES = 8 << 20
_ROW_BYTES = 1 << 10


def _format_page_record(page: dict, date: str) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest}').urn}>"

    payload = page["payload"]
    digest = format_sha1_digest(payload)
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]",
            lambda match: f"%{ord(match[0]):02X}",
            page["url"] or NO_URL,
        ),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if page["refers_to"] is None:
        return format_record(headers, http_head.encode() + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(page["refers_to"]),
        "WARC-Refers-To-Page-ID": page["refers_to"],
    }
    return format_record(headers | revisit_headers, http_head.encode())


def _with_revisit_refs(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``refers_to``, the canonical page id for each duplicate. Only digests are shuffled to find duplicates."""
    payload = or_empty("html").cast("binary")
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        F.unhex(F.sha1(payload)).alias("digest"),
    )
    by_digest = hashed_pages.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    duplicates = by_digest.agg(
        F.max("page_id").alias("original"), F.count("*").alias("copies")
    ).where("copies > 1")
    joined = adaptive_lookup_join(
        hashed_pages, materialize(duplicates.drop("copies")), ["digest"], "left"
    )
    return joined.select(
        "page_id", "url", "payload", F.nullif("original", "page_id").alias("refers_to")
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 256 << 20,
    level: int = 3,
    date: datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) under the new ``folder``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is stored as a response
    and the others as revisits of it. Each archive trains a compression dictionary on its first records and rolls over
    after ``archive_bytes``. Returns the persisted manifest: the ``file`` and ``n_records`` of each committed archive.

    Null HTML becomes an empty payload, a null or empty URL becomes ``about:blank``, and spaces and control characters
    in URLs are percent-encoded. Null ids rank lowest. Duplicate rows are all written with the same record id, and rows
    that tie for the largest id are all responses. Empty input produces no archives. Other columns are not read.
    """
    data_uri = qualify_path(pages.sparkSession, f"{folder}/data")
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _format_page_record(page, timestamp)
            for batch in batches
            for page in batch.to_pylist()
        )
        for first_record in records:
            samples = [first_record]
            sample_bytes = len(first_record)
            while sample_bytes < min(_SAMPLE_BYTES, archive_bytes) and (
                record := next(records, None)
            ):
                samples.append(record)
                sample_bytes += len(record)
            dictionary_frame, compressor = start_archive(samples, level)
            with attempt_file(data_uri, ".warc.zst") as (uri, sink):
                bytes_written = sink.write(
                    b"".join([dictionary_frame, *map(compressor.compress, samples)])
                )
                n_records = len(samples)
                while bytes_written < archive_bytes and (record := next(records, None)):
                    bytes_written += sink.write(compressor.compress(record))
                    n_records += 1
            yield pa.record_batch({"file": [uri], "n_records": [n_records]})

    manifest = _with_revisit_refs(pages, min_revisit_bytes).mapInArrow(
        write_partition, "file string, n_records long"
    )
    return stored(manifest, f"{folder}/manifest")


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """List the ``file`` URI of every ``.warc.zst`` archive under ``path``. Intended for archives with no manifest."""
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc.zst", recursiveFileLookup=True
    )
    return files.select(F.col("_metadata.file_path").alias("file"))


def _record_to_row(record: WarcRecord) -> dict:
    def parse_int_header(name: str) -> int | None:
        value = headers.get(name, "")
        return (
            int(value)
            if re.fullmatch(r"-?[0-9]{1,19}", value) and -(2**63) <= int(value) < 2**63
            else None
        )

    headers, payload = record.headers, record.payload
    size = len(payload)
    digest = hashlib.sha1(payload).hexdigest()
    if headers["warc-type"] == "revisit":
        size_match = _DECLARED_LENGTH.search(record.http_head)
        labeled_digest = headers.get("warc-payload-digest")
        algorithm, value = (
            parse_digest(labeled_digest) if labeled_digest else (None, b"")
        )
        payload = None
        size = size_match and int(size_match[1])
        digest = value.hex() if algorithm == "sha1" else None
    return {
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "date": headers["warc-date"],
        "url": headers.get("warc-target-uri"),
        "page_id": parse_int_header("warc-page-id"),
        "refers_to": parse_int_header("warc-refers-to-page-id"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _flat_map_rows(
    df: DataFrame, func: Callable[..., Iterator[dict]], schema_ddl: str
) -> DataFrame:
    """Flat-map ``func`` over the rows, passing columns as keyword arguments and emitting size-bounded batches."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def flat_map_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for row in itertools.chain.from_iterable(
            func(**kwargs) for batch in batches for kwargs in batch.to_pylist()
        ):
            buffer.append(row)
            buffered_bytes += _ROW_BYTES + len(row.get("payload") or b"")
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    return df.mapInArrow(flat_map_partition, schema_ddl)


def _plan_splits(file: str, split_bytes: int) -> Iterator[dict]:
    with open_file(file) as source:
        size = source.size()
    for start in range(0, size, split_bytes):
        yield {"file": file, "start": start, "stop": min(size, start + split_bytes)}


def _scan_split(file: str, start: int, stop: int) -> Iterator[dict]:
    """Yield the split with its ``first`` intact frame and the ``end`` of its last frame, both as byte offsets.

    A file's last split is not scanned, because no later split depends on it.
    """
    with open_file(file) as source:
        reader = io.BufferedReader(source, _BUFFER_BYTES)
        size = source.size()
        first, end = (
            scan_frame_bounds(reader, size, start, stop)
            if stop < size
            else (None, size)
        )
    yield {"file": file, "start": start, "stop": stop, "first": first, "end": end}


def _align_splits(file: str, splits: list[dict]) -> Iterator[dict]:
    """Yield byte ranges aligned to frame boundaries. A scan is reused only if it began where the previous one ended.

    Otherwise it hit corrupt data or mistook a frame inside a payload for a record, so the split is rescanned from
    the correct offset.
    """
    start = 0
    for split in splits:
        if start < split["stop"]:
            scan = (
                split
                if start in (split["start"], split["first"])
                else next(_scan_split(file, start, split["stop"]))
            )
            yield {"file": file, "start": start, "stop": scan["end"]}
            start = scan["end"]


def _read_records(file: str, start: int, stop: int, payloads: bool) -> Iterator[dict]:
    with open_file(file) as source:
        for offset, result in read_archive(
            io.BufferedReader(source, _BUFFER_BYTES), source.size(), start, stop
        ):
            try:
                fields = (
                    {"error": result}
                    if isinstance(result, str)
                    else _record_to_row(result)
                )
            except CorruptRecordError as error:
                fields = {"error": str(error)}
            yield {"file": file, "offset": offset} | fields | (
                {} if payloads else {"payload": None}
            )


def read_archives(
    archives: DataFrame, payloads: bool = True, split_bytes: int = 384 << 20
) -> DataFrame:
    """Read the archives whose URIs are in the ``file`` column and return one row per record.

    Each task streams about ``split_bytes`` of one archive. For larger archives, a first pass scans all splits in
    parallel for frame boundaries. The rows are identical to those of a sequential read.

    ``payload_bytes`` and ``payload_digest`` (SHA-1) describe the full payload. For revisits, they come from the headers
    and ``payload`` is null. If ``payloads`` is false, that column is always null, which avoids copying it to Spark.
    An undecodable frame, or a record with invalid headers, length or digests, produces a row with only ``file``,
    ``offset`` and ``error``, and reading resumes at the next frame. Empty files and null URIs produce no rows, and
    duplicate URIs are read once.
    """
    files = archives.select("file").dropna().distinct()
    files = files.repartition(
        archives.sparkSession.sparkContext.defaultParallelism, "file"
    )
    splits = stored(
        _flat_map_rows(
            files, partial(_plan_splits, split_bytes=split_bytes), _RANGES_SCHEMA
        )
    )
    scans = _flat_map_rows(
        repartition_per_row(splits),
        _scan_split,
        f"{_RANGES_SCHEMA}, first long, end long",
    )
    sorted_splits = F.sort_array(
        F.collect_list(F.struct("start", "stop", "first", "end"))
    ).alias("splits")
    ranges = stored(
        _flat_map_rows(
            scans.groupBy("file").agg(sorted_splits), _align_splits, _RANGES_SCHEMA
        )
    )
    return _flat_map_rows(
        repartition_per_row(ranges),
        partial(_read_records, payloads=payloads),
        _RECORDS_SCHEMA,
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for all responses and revisits. Unmatched revisits have null HTML."""
    responses = records.where(F.col("record_type") == "response").select(
        "page_id", "url", "payload_digest", "payload"
    )
    revisits = records.where(F.col("record_type") == "revisit").select(
        "page_id", "url", "payload_digest"
    )
    payload_lookup = responses.select("payload_digest", "payload").dropDuplicates(
        ["payload_digest"]
    )
    pages = responses.unionByName(
        lookup_join(revisits, payload_lookup, ["payload_digest"], "left")
    )
    return pages.select(
        "page_id",
        "url",
        F.make_valid_utf8(F.col("payload").cast("string")).alias("html"),
    )
