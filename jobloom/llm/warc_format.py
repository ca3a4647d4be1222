"""WARC 1.1 records in a Zstandard file: an optional dictionary in a skippable frame, then one frame per record."""

import base64
import hashlib
import io
import re
import struct
from collections.abc import Iterator
from typing import NamedTuple

import zstandard

# Magic numbers and header rules defined by the Zstandard and WARC specifications.
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
DICTIONARY_FRAME_MAGIC = b"\x5d\x2a\x4d\x18"
VERSIONS = ("WARC/1.0", "WARC/1.1")
REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
TYPES_WITH_TARGET = (
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
)
BLANK_LINE = b"\r\n\r\n"

_SKIPPABLE_FRAME = re.compile(rb"[\x50-\x5f]\x2a\x4d\x18(....)", re.DOTALL)
_DATE = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
# Zstandard's maximum compression ratio is 32,768:1, so one chunk decompresses to at most 64 MB.
_CHUNK_BYTES = 2 << 10
_HEAD_BYTES = 16 << 20
_DICTIONARY_BYTES = 64 << 10


class CorruptRecordError(ValueError):
    """Raised when a frame or record is malformed."""


class WarcRecord(NamedTuple):
    """A validated WARC record. Header names are lowercase."""

    headers: dict[str, str]
    http_head: bytes
    payload: bytes


def format_sha1_digest(data: bytes) -> str:
    """Return the SHA-1 digest of ``data`` in WARC header format."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def parse_digest(labeled_digest: str) -> tuple[str, bytes]:
    """Parse ``algorithm:value`` into the algorithm name and digest bytes. The value may be Base32 or hexadecimal."""
    algorithm, _, value = labeled_digest.partition(":")
    try:
        if len(value.rstrip("=")) == 2 * hashlib.new(algorithm).digest_size:
            return algorithm.lower(), bytes.fromhex(value)
        return algorithm.lower(), base64.b32decode(
            value + "=" * (-len(value) % 8), casefold=True
        )
    except (TypeError, ValueError) as error:
        raise CorruptRecordError(f"unreadable digest {labeled_digest!r}") from error


def format_record(headers: dict[str, object], block: bytes) -> bytes:
    """Serialize a record, adding length and digest headers for ``block``. Headers whose value is None are omitted."""
    headers = headers | {
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        VERSIONS[-1],
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE])


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")
    ).split("\r\n")
    if version not in VERSIONS:
        raise CorruptRecordError("no WARC version line")
    fields = [line.partition(":") for line in lines]
    if not all(name and colon for name, colon, _ in fields):
        raise CorruptRecordError("malformed header line")
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    target_headers = (
        ("warc-target-uri",) if headers.get("warc-type") in TYPES_WITH_TARGET else ()
    )
    if missing := [
        name for name in REQUIRED_HEADERS + target_headers if not headers.get(name)
    ]:
        raise CorruptRecordError(f"missing header {missing[0]}")
    if not _DATE.fullmatch(headers["warc-date"]):
        raise CorruptRecordError("malformed warc-date")
    return headers


def _check_digest(headers: dict[str, str], name: str, data: bytes) -> None:
    if name in headers:
        algorithm, digest = parse_digest(headers[name])
        if hashlib.new(algorithm, data).digest() != digest:
            raise CorruptRecordError(f"{name} does not match")


def parse_record(frame: bytes) -> WarcRecord:
    """Parse a decompressed frame as exactly one record, validating its headers, length and digests."""
    raw_headers, _, rest = frame.partition(BLANK_LINE)
    headers = _parse_headers(raw_headers)
    block = rest.removesuffix(BLANK_LINE)
    if len(block) == len(rest):
        raise CorruptRecordError("no blank lines after the block")
    if headers["content-length"].lstrip("0") != str(len(block)).lstrip("0"):
        raise CorruptRecordError(
            f"content-length is {headers['content-length']} but the block has {len(block)} bytes"
        )
    _check_digest(headers, "warc-block-digest", block)
    is_http = headers.get("content-type", "").startswith("application/http")
    http_head, _, payload = (
        block.partition(BLANK_LINE) if is_http else (b"", b"", block)
    )
    if headers["warc-type"] != "revisit" and not headers.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }:
        _check_digest(headers, "warc-payload-digest", payload)
    return WarcRecord(headers, http_head, payload)


def start_archive(
    samples: list[bytes], level: int
) -> tuple[bytes, zstandard.ZstdCompressor]:
    """Return a new archive's dictionary frame and compressor. With too few samples to train on, the frame is empty."""
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=256, d=8, steps=1, level=level
        )
    except zstandard.ZstdError:
        return b"", zstandard.ZstdCompressor(level, write_checksum=True)
    compressed = zstandard.compress(dictionary.as_bytes())
    frame = DICTIONARY_FRAME_MAGIC + struct.pack("<I", len(compressed)) + compressed
    return frame, zstandard.ZstdCompressor(level, dictionary, write_checksum=True)


def _load_dictionary(
    source: io.BufferedReader, size: int
) -> zstandard.ZstdDecompressor:
    frame_header = source.read(8)
    if not frame_header.startswith(DICTIONARY_FRAME_MAGIC):
        source.seek(0)
        return zstandard.ZstdDecompressor()
    length = int.from_bytes(frame_header[4:], "little")
    if 8 + length > size:
        raise CorruptRecordError("the file ends inside it")
    data = source.read(length)
    if data.startswith(FRAME_MAGIC):
        data = b"".join(
            _iter_decoded_chunks(io.BytesIO(data), zstandard.ZstdDecompressor())
        )
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(data))


def _iter_decoded_chunks(
    source: io.BufferedIOBase, decompressor: zstandard.ZstdDecompressor
) -> Iterator[bytes]:
    decoder = decompressor.decompressobj()
    while not decoder.eof:
        if not (chunk := source.read(_CHUNK_BYTES)):
            raise CorruptRecordError("the file ends inside a frame")
        yield decoder.decompress(chunk)
    source.seek(-len(decoder.unused_data), io.SEEK_CUR)


def _declared_record_size(prefix: bytes) -> int:
    """Return the total size of a record in bytes, as declared by its headers."""
    raw_headers = prefix[:_HEAD_BYTES].partition(BLANK_LINE)[0]
    size_match = re.fullmatch(
        "0*([0-9]{1,18})", _parse_headers(raw_headers)["content-length"]
    )
    if not size_match:
        raise CorruptRecordError("malformed content-length")
    return len(raw_headers) + int(size_match[1]) + 2 * len(BLANK_LINE)


def _decode_frame(
    source: io.BufferedReader, decompressor: zstandard.ZstdDecompressor
) -> bytes:
    """Decompress one frame. To avoid exhausting memory, fail as soon as a large frame exceeds its declared size."""
    frame, max_size = bytearray(), None
    for chunk in _iter_decoded_chunks(source, decompressor):
        frame += chunk
        if len(frame) > _HEAD_BYTES and len(frame) > (
            max_size := max_size or _declared_record_size(frame)
        ):
            raise CorruptRecordError("the frame holds more than its content-length")
    return bytes(frame)


def _seek_frame(source: io.BufferedReader, offset: int) -> None:
    """Seek to the first frame magic number at or after ``offset``, or to EOF if there is none."""
    while True:
        source.seek(offset)
        chunk = source.read(_CHUNK_BYTES)
        if FRAME_MAGIC in chunk:
            source.seek(offset + chunk.index(FRAME_MAGIC))
        if FRAME_MAGIC in chunk or len(chunk) < _CHUNK_BYTES:
            return
        offset += len(chunk) - len(FRAME_MAGIC)


def _iter_frames(
    source: io.BufferedReader,
    size: int,
    decompressor: zstandard.ZstdDecompressor,
    start: int,
    stop: int,
) -> Iterator[tuple[int, bytes | str]]:
    """Yield the offset and the content or error message of each frame that starts before ``stop``.

    Leaves ``source`` positioned at the start of the next frame.
    """
    source.seek(max(start, source.tell()))
    while (offset := source.tell()) < stop:
        skippable = _SKIPPABLE_FRAME.match(source.read(8))
        if (
            skippable
            and (end := offset + 8 + int.from_bytes(skippable[1], "little")) <= size
        ):
            source.seek(end)
            continue
        source.seek(offset)
        try:
            yield offset, _decode_frame(source, decompressor)
        except (CorruptRecordError, zstandard.ZstdError) as error:
            yield offset, str(error)
            _seek_frame(source, offset + 1)


def scan_frame_bounds(
    source: io.BufferedReader, size: int, start: int, stop: int
) -> tuple[int | None, int]:
    """Scan frames from ``start`` to ``stop`` and return the first intact frame's offset and the final read position."""
    try:
        decompressor = _load_dictionary(source, size)
    except (CorruptRecordError, zstandard.ZstdError):
        return None, size
    frames = _iter_frames(source, size, decompressor, start, stop)
    return (
        min(
            (offset for offset, frame in frames if isinstance(frame, bytes)),
            default=None,
        ),
        source.tell(),
    )


def read_archive(
    source: io.BufferedReader, size: int, start: int = 0, stop: int | None = None
) -> Iterator[tuple[int, WarcRecord | str]]:
    """Yield each frame's offset with its parsed record or an error message. Reading resumes after corrupt data.

    ``start`` must be 0 or the offset of a frame. Frames that start at or after ``stop`` are excluded.
    """
    try:
        decompressor = _load_dictionary(source, size)
    except (CorruptRecordError, zstandard.ZstdError) as error:
        yield 0, f"unreadable dictionary: {error}"
        return
    for offset, frame in _iter_frames(
        source, size, decompressor, start, size if stop is None else stop
    ):
        try:
            yield offset, frame if isinstance(frame, str) else parse_record(frame)
        except CorruptRecordError as error:
            yield offset, str(error)
