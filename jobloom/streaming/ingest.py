"""Validate raw messages and store them as events. Invalid messages are quarantined, never discarded.

Each job's output directory has the partitions ``outcome=stored`` and ``outcome=quarantined``. Spark's file sink writes
both in one pass and commits each batch to a metadata log in that directory, so a restarted job neither loses nor
duplicates messages. Read the root directory rather than a partition to see only committed files.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.functions.events import APPLY, BOOKMARK, VIEW
from jobloom.functions.ids import stable_id
from jobloom.functions.json_values import (
    as_boolean,
    as_int,
    as_number,
    as_string,
    is_missing,
    get_path,
    get_string,
)
from jobloom.functions.text import date_prefix, is_non_empty, trim_whitespace
from jobloom.functions.times import is_iso_date_or_time, utc_date, ntz_to_timestamp
from jobloom.operators.merge import anti_join
from jobloom.operators.parsing import with_pushdown_barrier
from jobloom.session import materialize, resolve_output_dir
from jobloom.sources import files
from jobloom.sources.inputs import INGESTED_LOG, QUARANTINED, STORED
from jobloom.streaming.messages import (
    EVENT_COLUMNS,
    decoded,
    get_rejection_reason,
    with_parsed_event,
)
from jobloom.streaming.runtime import read_message_stream, run_streams

# Keys that every logged event must have as strings, in validation order.
REQUIRED_KEYS = ("event_id", "timestamp", "session_id", "user_id", "event_type")

# Event types allowed in the activity table, and the JSON types of its optional fields.
ACTIVITY_TYPES = (
    VIEW,
    BOOKMARK,
    APPLY,
    "search_job",
    "analyze_document",
    "view_feedback",
    "submit_survey",
)
_ACTIVITY_FIELDS = {
    "job_id": as_string,
    "is_ai_recommended": as_boolean,
    "match_score": as_number,
    "region_sido": as_string,
    "time_on_page_sec": as_int,
    "session_id": as_string,
    "session_duration": as_int,
    "target_type": as_string,
    "target_id": as_string,
    "meta": as_string,
}

_DECODED_PARTITIONS = ["outcome", "day"]
_QUARANTINE_COLUMNS = ("message_id", "received_at", "payload", "reason")


def _is_valid() -> Column:
    return F.col("reason").isNull()


def validate_for_event_log(
    messages: DataFrame, required_keys: Sequence[str] = REQUIRED_KEYS
) -> DataFrame:
    """Validate messages for the event log, adding ``log_date`` and a rejection ``reason`` (null if valid)."""
    event = F.col("event")
    raw_timestamp = F.col("stamp")
    key_checks = {
        f"missing_{key}": get_string(event, key).isNotNull() for key in required_keys
    }
    parsed = with_pushdown_barrier(
        with_parsed_event(messages), stamp=get_string(event, "timestamp")
    )
    reason = get_rejection_reason(
        key_checks | {"bad_timestamp": is_iso_date_or_time(raw_timestamp)}
    )
    return with_pushdown_barrier(
        parsed, reason=reason, log_date=date_prefix(raw_timestamp)
    ).drop("event", "stamp")


def validate_for_activity_log(messages: DataFrame) -> DataFrame:
    """Validate messages for the activity table, adding its columns and a rejection ``reason`` (null if valid)."""
    event = F.col("event")
    typed = with_pushdown_barrier(
        with_parsed_event(messages),
        user_id=get_string(event, "user_id"),
        event_type=get_string(event, "event_type"),
        **{
            name: convert(get_path(event, name))
            for name, convert in _ACTIVITY_FIELDS.items()
        },
    )
    checks = {
        "missing_user_id": is_non_empty("user_id"),
        "unknown_event_type": F.col("event_type").isin(*ACTIVITY_TYPES),
        **{
            f"bad_{name}": F.col(name).isNotNull() | is_missing(get_path(event, name))
            for name in _ACTIVITY_FIELDS
        },
    }
    return with_pushdown_barrier(typed, reason=get_rejection_reason(checks)).drop(
        "event"
    )


def _format_log_line() -> Column:
    """Format the raw payload as a single line, adding the message ID for traceability."""
    payload = trim_whitespace("payload")
    json_prefix = F.replace(
        F.replace(F.left(payload, F.length(payload) - 1), F.lit("\n")), F.lit("\r")
    )
    message_id = F.coalesce(F.col("message_id").cast("string"), F.lit("null"))
    return F.concat(json_prefix, F.lit(', "_message_id": '), message_id, F.lit("}"))


def _build_outcome_column() -> Column:
    return F.when(_is_valid(), STORED).otherwise(QUARANTINED).alias("outcome")


def _build_columns_by_outcome(stored_columns: Sequence[str]) -> list[Column]:
    """Build one projection for stored and quarantined rows. Columns that do not apply to a row's outcome are null."""
    shared = [name for name in stored_columns if name in _QUARANTINE_COLUMNS]
    return [
        *map(F.col, shared),
        *(
            F.when(_is_valid(), F.col(name)).alias(name)
            for name in stored_columns
            if name not in shared
        ),
        *(
            F.when(~_is_valid(), F.col(name)).alias(name)
            for name in _QUARANTINE_COLUMNS
            if name not in shared
        ),
        _build_outcome_column(),
    ]


def _append_to_table(rows: DataFrame, out_dir: str, name: str, live: bool) -> DataFrame:
    """Stream ``rows`` into the Parquet table ``out_dir/name`` and return its non-quarantined rows."""
    spark = rows.sparkSession
    path = f"{out_dir}/{name}"
    writer = (
        rows.writeStream.format("parquet").partitionBy("outcome").option("path", path)
    )
    run_streams(spark, {name: writer}, out_dir, live)
    return (
        spark.read.schema(rows.schema).parquet(path).filter(F.col("outcome") == STORED)
    )


def event_log_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    required_keys: list[str] | None = None,
    topic: str | None = None,
    live: bool = False,
) -> DataFrame:
    """Append valid messages to the date-partitioned JSON Lines event log and quarantine the rest.

    All payload keys are preserved. The result is read back from the output files, so it shows each message's outcome.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    path = f"{out_dir}/{INGESTED_LOG}"
    validated = validate_for_event_log(
        read_message_stream(spark, data_dir, topic), required_keys or REQUIRED_KEYS
    )
    rejection = F.to_json(
        F.struct(
            F.col("message_id").alias("_message_id"), "received_at", "payload", "reason"
        )
    )
    lines = validated.select(
        F.when(_is_valid(), _format_log_line()).otherwise(rejection).alias("value"),
        _build_outcome_column(),
        F.when(_is_valid(), F.col("log_date")).alias("log_date"),
    )
    writer = (
        lines.writeStream.format("text")
        .partitionBy("outcome", "log_date")
        .option("path", path)
    )
    run_streams(spark, {INGESTED_LOG: writer}, out_dir, live)

    is_accepted = F.col("outcome") == STORED
    reader = spark.read.schema(
        "_message_id bigint, event_id string, reason string, outcome string, log_date string"
    )
    return reader.json(path).select(
        F.col("_message_id").alias("message_id"),
        is_accepted.alias("accepted"),
        F.when(~is_accepted, F.col("reason")).alias("reason"),
        F.when(is_accepted, F.col("event_id")).alias("event_id"),
        "log_date",
    )


def activity_log_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: str | None = None,
    live: bool = False,
) -> DataFrame:
    """Append messages with an allowed event type and valid fields to the activity table and quarantine the rest."""
    validated = validate_for_activity_log(
        read_message_stream(spark, data_dir, topic)
    ).withColumns(
        {
            "id": stable_id("activity", "message_id", "received_at", "payload"),
            "created_at": F.col("received_at"),
        }
    )
    columns = ["message_id", "user_id", "event_type", *_ACTIVITY_FIELDS, "created_at"]
    rows = validated.select(*_build_columns_by_outcome(["id", *columns]))
    return _append_to_table(
        rows, resolve_output_dir(spark, out_dir), "activity_log", live
    ).select(*columns)


def _append_new_rows(batch: DataFrame, path: str) -> None:
    """Append the distinct rows of ``batch`` that are not yet in the table, reading only the affected partitions.

    The write is idempotent: retrying a partially written or completed batch adds only the missing rows.
    """
    spark = batch.sparkSession
    rows = materialize(batch.distinct())
    # Safe to collect: the result grows with the number of days, not the number of rows.
    partitions = rows.select(*_DECODED_PARTITIONS).distinct().collect()
    partition_dirs = [
        f"{path}/outcome={outcome}/day={day}" for outcome, day in partitions
    ]
    if existing := [
        directory for directory in partition_dirs if files.exists(spark, directory)
    ]:
        rows = anti_join(
            rows,
            spark.read.schema(rows.schema).option("basePath", path).parquet(*existing),
            rows.columns,
        )
    rows.hint("rebalance", *_DECODED_PARTITIONS).write.parquet(
        path, "append", _DECODED_PARTITIONS
    )


def stream_event_decode(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: str | None = None,
    live: bool = False,
) -> DataFrame:
    """Decode messages into the typed event table, deduplicating events however late or often they are resent.

    The table is partitioned by ``day`` (days since the Unix epoch), using event time for valid messages and arrival
    time for rejected ones.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    path = f"{out_dir}/decoded_events"
    checks = {
        "missing_event_id": F.col("event_id").isNotNull(),
        "bad_timestamp": F.col("event_time").isNotNull(),
    }
    validated = with_pushdown_barrier(
        decoded(read_message_stream(spark, data_dir, topic)),
        reason=get_rejection_reason(checks),
    )
    partition_time = F.when(_is_valid(), F.col("event_time")).otherwise(
        ntz_to_timestamp("received_at")
    )
    day = F.coalesce(F.unix_date(utc_date(partition_time)), F.lit(0)).alias("day")
    rows = validated.select(*_build_columns_by_outcome(EVENT_COLUMNS), day)
    writer = rows.writeStream.foreachBatch(
        lambda batch, _: _append_new_rows(batch, path)
    )
    run_streams(spark, {"decoded_events": writer}, out_dir, live)
    return (
        spark.read.schema(rows.schema)
        .parquet(path)
        .filter(F.col("outcome") == STORED)
        .select(*EVENT_COLUMNS)
    )
