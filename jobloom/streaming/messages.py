"""Parse event message payloads. All functions work on both streaming and batch DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.functions.json_values import (
    as_boolean,
    as_int,
    as_string,
    is_object,
    get_path,
    get_string,
)
from jobloom.functions.times import iso_instant, ntz_to_timestamp
from jobloom.operators.parsing import with_pushdown_barrier, with_parsed_json

BAD_JSON = "bad_json"

_EVENT_FIELDS = {
    "event_id": as_string,
    "event_type": as_string,
    "user_id": as_string,
    "job_id": as_string,
    "is_ai_recommended": as_boolean,
    "session_duration": as_int,
}
EVENT_COLUMNS = (*_EVENT_FIELDS, "event_time")


def with_parsed_event(messages: DataFrame) -> DataFrame:
    """Parse the payload into the variant column ``event``, which is null for invalid JSON."""
    return with_parsed_json(messages, "event", F.col("payload"))


def get_rejection_reason(checks: dict[str, Column]) -> Column:
    """Return ``bad_json`` if ``event`` is not an object, else the first failed check's name, or null if all pass."""
    all_checks = {BAD_JSON: is_object(F.col("event"))} | checks
    return F.coalesce(
        *(
            F.when(condition, None).otherwise(reason)
            for reason, condition in all_checks.items()
        )
    )


def decoded(messages: DataFrame) -> DataFrame:
    """Add ``event`` and the typed ``EVENT_COLUMNS``. Missing values and type mismatches become null."""
    event = F.col("event")
    parsed = with_pushdown_barrier(
        with_parsed_event(messages), stamp=get_string(event, "timestamp")
    )
    timed_events = with_pushdown_barrier(
        parsed, event_time=iso_instant(F.col("stamp"))
    ).drop("stamp")
    return timed_events.withColumns(
        {
            name: convert(get_path(event, name))
            for name, convert in _EVENT_FIELDS.items()
        }
    )


def decode_timed_events(messages: DataFrame) -> DataFrame:
    """Decode messages, keep those with an ``event_time``, and add the arrival timestamp ``arrived_at``."""
    return (
        decoded(messages)
        .filter(F.col("event_time").isNotNull())
        .withColumn("arrived_at", ntz_to_timestamp("received_at"))
    )
