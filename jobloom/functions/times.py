"""Date and time helpers. Naive timestamps are interpreted as UTC, regardless of the session time zone."""

import re
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobloom.errors import OptionError

MICROS_PER_SECOND = 1_000_000

# ISO 8601 formats accepted from clients.
_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME = r"[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?"
_OFFSET = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"

_UNIT_SECONDS = {
    "s": 1,
    "second": 1,
    "m": 60,
    "minute": 60,
    "h": 3600,
    "hour": 3600,
    "d": 86400,
    "day": 86400,
}


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")


def ntz_to_timestamp(timestamp_ntz: Column | str) -> Column:
    """Convert a ``timestamp_ntz`` to a timestamp, interpreting it as UTC."""
    # Both a cast and timestamp_diff would use the session time zone and be affected by its DST gaps.
    return F.timestamp_seconds(
        F.try_subtract(timestamp_ntz, _epoch()).cast("decimal(18, 6)")
    )


def timestamp_to_ntz(timestamp: Column | str) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    return _epoch() + F.unix_micros(timestamp) * F.expr("INTERVAL 1 MICROSECOND")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def utc_now() -> Column:
    """Return the current UTC time as a ``timestamp_ntz`` literal, so every task and retry sees the same value."""
    return F.lit(datetime.now(UTC).replace(tzinfo=None).isoformat()).cast(
        "timestamp_ntz"
    )


def iso_instant(text: Column) -> Column:
    """Parse an ISO 8601 date and time into a timestamp, returning null for any other input.

    Spark's cast is too lenient (it accepts ``2026-8-4``) yet rejects an offset directly after the
    minutes, so the format is validated first and the offset is applied manually.
    """
    local_time = F.regexp_extract(
        text, rf"\A({_DATE}{_TIME})(?:Z|{_OFFSET})?\z", 1
    ).try_cast("timestamp_ntz")
    sign = F.substring(text, -6, 1)
    minutes = F.substring(text, -5, 2).try_cast("long") * 60 + F.substring(
        text, -2, 2
    ).try_cast("long")
    offset_minutes = (
        F.when(sign == "+", minutes).when(sign == "-", -minutes).otherwise(0)
    )
    return F.timestamp_micros(
        F.unix_micros(ntz_to_timestamp(local_time))
        - offset_minutes * 60 * MICROS_PER_SECOND
    )


def is_iso_date_or_time(text: Column) -> Column:
    """Return whether ``text`` is a valid ISO 8601 date, with or without a time component."""
    return iso_instant(
        F.when(F.length(text) == 10, F.concat(text, F.lit("T00:00"))).otherwise(text)
    ).isNotNull()


def parse_iso_date(text: Column) -> Column:
    """Parse a ``YYYY-MM-DD`` date, returning null if it is invalid."""
    return F.when(text.rlike(rf"\A{_DATE}\z"), text.try_cast("date"))


def format_iso_seconds(timestamp_ntz: Column | str) -> Column:
    """Format a ``timestamp_ntz`` as an ISO 8601 string without fractional seconds."""
    return F.replace(
        F.substring(F.concat(F.lit(""), timestamp_ntz), 1, 19), F.lit(" "), F.lit("T")
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in seconds, with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add ``seconds`` to a timestamp."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def window_start(timestamp: Column | str, window_seconds: int) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains ``timestamp``."""
    epoch_seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(
        epoch_seconds - F.pmod(epoch_seconds, F.lit(window_seconds))
    )


def parse_duration_seconds(text: str) -> int:
    """Parse a duration option such as ``60s``, ``2m`` or ``3 days`` into seconds."""
    match = re.fullmatch(
        r"(\d+) *(?:([smhd])|(second|minute|hour|day)s?)", text.strip()
    )
    if not match:
        raise OptionError(
            f"{text!r} is not a duration; write it like 60s, 2m or 3 days"
        )
    return int(match[1]) * _UNIT_SECONDS[match[2] or match[3]]
