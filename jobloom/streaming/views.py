"""Streaming jobs on view events: view counts per posting and view-to-apply matching."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.functions.events import APPLY, VIEW, is_event_type
from jobloom.functions.times import (
    parse_duration_seconds,
    iso_instant,
    add_seconds,
    seconds_between,
    utc_date,
)
from jobloom.operators.copies import deduplicate_within_batches
from jobloom.operators.parsing import with_pushdown_barrier
from jobloom.session import resolve_output_dir
from jobloom.sources.inputs import find_input, read_input
from jobloom.sources.stored import StoredTable
from jobloom.streaming.runtime import (
    STATE_ON_DISK,
    get_backlog_batch_bytes,
    run_streams,
    get_streaming_query_id,
    with_watermark_column,
)
from jobloom.streaming.view_table import ViewTable

# An apply matches a view from one minute before it (to allow for clock skew) to 24 hours after it.
APPLY_LEAD_SECONDS = 60
APPLY_DEADLINE_SECONDS = 24 * 3600
LOG_LATENESS = "4 days"
# Number of salt buckets for views with the same ID and day. Each apply is replicated to every bucket.
VIEW_LANES = 4


def _with_event_time(events: DataFrame, *event_types: str) -> DataFrame:
    rows = events.filter(is_event_type(*event_types) & F.col("view_id").isNotNull())
    return with_pushdown_barrier(
        rows, event_time=iso_instant(F.col("timestamp"))
    ).filter(F.col("event_time").isNotNull())


def _select_watermarked_events(
    events: DataFrame, event_type: str, lateness: str, *columns: str
) -> DataFrame:
    """Select ``view_id``, ``event_time`` and ``columns`` for one event type and add the watermarked ``clock``."""
    timed_events = _with_event_time(events, event_type)
    keys = ["view_id", "event_time", *columns]
    return with_watermark_column(
        deduplicate_within_batches(timed_events.select(*keys), keys),
        "event_time",
        "clock",
        lateness,
    )


def view_apply_matches(events: DataFrame, lateness: str = LOG_LATENESS) -> DataFrame:
    """Join the apply and view streams, regardless of arrival order, and compute the seconds from view to apply.

    Applies are deduplicated before the join and matches from duplicate views after it. This avoids join fan-out,
    and views, which make up most of the log, are shuffled and held in state only once. The join key includes the
    view's day and a salt (``lane``) to reduce skew when a faulty client keeps reusing an ID. The time range and the
    watermark let Spark evict an event from state once no event delayed by up to ``lateness`` can match it.
    """
    bucket_columns = {
        "view_day": utc_date("event_time"),
        "lane": F.pmod(F.hash("event_time"), F.lit(VIEW_LANES)),
    }
    views = _select_watermarked_events(events, VIEW, lateness).withColumns(
        bucket_columns
    )
    earliest = add_seconds("event_time", -APPLY_DEADLINE_SECONDS)
    latest = add_seconds("event_time", APPLY_LEAD_SECONDS)
    applies = _select_watermarked_events(
        events, APPLY, lateness, "event_id"
    ).dropDuplicates()
    applies = applies.withColumn(
        "view_day", F.explode(F.sequence(utc_date(earliest), utc_date(latest)))
    )
    applies = applies.withColumn("lane", F.explode(F.lit(list(range(VIEW_LANES)))))
    # Add the deadline as two unequal intervals. A full day would be treated as a calendar day, which daylight saving
    # can shorten, and two equal intervals would count as one when Spark derives the state watermark for views.
    join_condition = F.expr(
        f"""view.view_id = apply.view_id AND view.view_day = apply.view_day AND view.lane = apply.lane
        AND apply.clock >= view.clock - INTERVAL {APPLY_LEAD_SECONDS} SECONDS
        AND apply.clock <= view.clock + INTERVAL {APPLY_DEADLINE_SECONDS - 1} SECONDS + INTERVAL 1 SECOND"""
    )
    matches = (
        views.alias("view")
        .join(applies.alias("apply"), join_condition)
        .select(
            "view.clock",
            "view.view_id",
            F.col("view.event_time").alias("viewed_at"),
            F.col("apply.event_id").alias("apply_event_id"),
            F.col("apply.event_time").alias("applied_at"),
        )
    )
    deduplicated = matches.dropDuplicates().drop("clock")
    return deduplicated.withColumn(
        "seconds_to_apply", seconds_between("viewed_at", "applied_at")
    )


def _quarantine_late_events(
    progress: StoredTable, lateness: str, path: str, batch: DataFrame, batch_id: int
) -> None:
    """Quarantine events in ``batch`` that are at least ``lateness`` behind the max event time of earlier batches."""
    batch_tag = f"{get_streaming_query_id(batch.sparkSession)}-{batch_id}"
    if progress.tag() == batch_tag:
        return
    event_times = batch.select("event_time")
    if progress.exists():
        late_events = batch.filter(
            add_seconds("event_time", parse_duration_seconds(lateness))
            <= progress.read().scalar()
        )
        if not late_events.isEmpty():
            late_events.write.parquet(f"{path}/batch={batch_tag}", "overwrite")
        event_times = event_times.union(progress.read())
    progress.replace(
        event_times.agg(F.max("event_time").alias("event_time")), tag=batch_tag
    )


def stream_view_counter(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, live: bool = False
) -> DataFrame:
    """Incrementally update each catalog posting's view count from the event log."""
    out_dir = resolve_output_dir(spark, out_dir)
    table = ViewTable(spark, out_dir)
    events = find_input(spark, data_dir, "behavior_events").read_stream(
        get_backlog_batch_bytes(spark)
    )
    views = events.filter(is_event_type(VIEW)).select("job_id")
    writer = views.writeStream.foreachBatch(
        lambda batch, batch_id: table.add(
            batch, get_streaming_query_id(spark), batch_id
        )
    )
    run_streams(spark, {"view_counters": writer}, out_dir, live)
    counters = (
        read_input(spark, data_dir, "job_catalog")
        .join(table.read(), "id", "left")
        .fillna({"added_views": 0})
    )
    return counters.select(
        "id",
        "added_views",
        (F.col("view_count") + F.col("added_views")).alias("view_count"),
    )


def stream_view_apply_match(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lateness: str = LOG_LATENESS,
    live: bool = False,
) -> DataFrame:
    """Match applies to their views with a stream-stream join and append the matches to a table.

    Join state is kept on disk unless the session configures another state store. Views and applies that arrive more
    than ``lateness`` behind the log may miss matches already evicted from state, so they are quarantined in
    ``late_events``.
    """
    event_log = find_input(spark, data_dir, "behavior_events")
    out_dir = resolve_output_dir(spark, out_dir)
    path = f"{out_dir}/view_apply_matches"
    matches = view_apply_matches(event_log.read_stream(), lateness)
    progress = StoredTable(spark, out_dir, "newest_event")
    quarantine_late = partial(
        _quarantine_late_events, progress, lateness, f"{out_dir}/late_events"
    )
    writers = {
        "view_apply_matches": matches.writeStream.format("parquet").option(
            "path", path
        ),
        "late_events": _with_event_time(
            event_log.read_stream(), VIEW, APPLY
        ).writeStream.foreachBatch(quarantine_late),
    }
    run_streams(spark, writers, out_dir, live, STATE_ON_DISK)
    return spark.read.schema(matches.schema).parquet(path)
