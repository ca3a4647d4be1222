"""Event counts per 30-second window, event type and recommendation flag, with a backfill for late data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.functions.times import parse_duration_seconds, add_seconds, seconds_between
from jobloom.session import materialize, resolve_output_dir
from jobloom.sources import files
from jobloom.sources.database import Database
from jobloom.sources.inputs import read_input
from jobloom.streaming.messages import decode_timed_events
from jobloom.streaming.runtime import (
    CLOCK_LEAD_SECONDS,
    read_message_stream,
    run_streams,
    get_streaming_query_id,
    with_watermark_column,
)
from jobloom.streaming.window_table import WINDOW_COLUMNS, WINDOW_KEY, WindowTable

WINDOW_SECONDS = 30
WATERMARK = "60s"
# Number of its own micro-batches (two hours' worth) a live run retains in the changelog read by the monitor query.
LOGGED_BATCHES = 240
COUNTED_COLUMNS = ("event_time", "event_type", "is_ai_recommended")


def count_events_by_window(events: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate ``decode_timed_events`` output into ``event_count`` and ``extra_aggs`` per window, type and flag."""
    grouped = events.groupBy(
        F.window("event_time", f"{WINDOW_SECONDS} seconds"),
        "event_type",
        "is_ai_recommended",
    )
    bounds = [
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
    ]
    return (
        grouped.agg(F.count("*").alias("event_count"), *extra_aggs)
        .select(*bounds, "*")
        .drop("window")
    )


def count_closed_windows(events: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """Return a stream of window counts, each emitted once, when event time is ``watermark`` past the window's end."""
    counts = count_events_by_window(
        with_watermark_column(
            events.select(*COUNTED_COLUMNS), "event_time", "event_time", watermark
        )
    )
    bounds = ("window_start", "window_end")
    return counts.withColumns(
        {bound: add_seconds(bound, -CLOCK_LEAD_SECONDS) for bound in bounds}
    )


def realtime_event_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    watermark: str = WATERMARK,
    topic: str | None = None,
    live: bool = False,
    console: bool = False,
    database: Database | None = None,
) -> DataFrame:
    """Stream closed-window counts into the window table and mirror them to a JSON or console sink.

    Windows are upserted by key, so neither a retried batch nor a replay after checkpoint loss adds rows.
    A failed write fails its batch, which is retried on restart. The monitor query reads the changelog of
    upserted batches, so messages are counted only once and its output always matches what was stored.
    If ``database`` is given, the windows are also upserted into its realtime_event_stats table.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    table = WindowTable(spark, out_dir)
    changelog_dir = f"{out_dir}/realtime_event_changes"
    table.drop_older_duplicates()
    created_batch_dirs: list[files.NewFolder] = []

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        path = f"{changelog_dir}/{get_streaming_query_id(spark)}-{batch_id}"
        # A retried batch must still be computed, because that is when Spark commits its state.
        already_logged = files.exists(spark, f"{path}/_SUCCESS")
        if live and not files.exists(spark, path):
            created_batch_dirs.append(files.NewFolder(spark, path))
            if len(created_batch_dirs) > LOGGED_BATCHES:
                created_batch_dirs.pop(0).discard()
        batch_df.write.format("noop" if already_logged else "parquet").mode(
            "overwrite"
        ).save(path)
        counts = spark.read.schema(batch_df.schema).parquet(path)
        table.upsert(counts)
        if database:
            database.upsert(counts, "realtime_event_stats", WINDOW_KEY)

    messages = read_message_stream(
        spark, data_dir, topic, start="latest" if live else "earliest", at_once=True
    )
    closed_windows = count_closed_windows(decode_timed_events(messages), watermark)
    monitor_writer = (
        spark.readStream.schema(closed_windows.schema)
        .parquet(f"{changelog_dir}/*")
        .writeStream
    )
    writers = {
        "realtime_event_stats": closed_windows.writeStream.foreachBatch(upsert_batch),
        "realtime_event_monitor": monitor_writer.format(
            "console" if console else "json"
        ).options(path=f"{out_dir}/realtime_event_monitor", truncate=False),
    }
    run_streams(spark, writers, out_dir, live)
    return table.read().select(*WINDOW_COLUMNS)


def backfill_windows(
    messages: DataFrame, table: WindowTable, watermark: str = WATERMARK
) -> DataFrame:
    """Deduplicate the table by key, then recompute windows with messages delayed by more than ``watermark``.

    Returns every key with its pre-backfill ``stored_rows`` and ``old_count``, current count and ``action`` taken.
    """
    before_df = materialize(
        table.read()
        .groupBy(F.struct(*WINDOW_KEY).alias("key"))
        .agg(
            F.count("*").cast("int").alias("stored_rows"),
            F.max(F.struct("loaded_at", "event_count")).alias("old"),
        )
    )
    table.drop_older_duplicates()
    longest_delay = F.max(seconds_between("event_time", "arrived_at")).alias(
        "longest_delay"
    )
    counts = count_events_by_window(decode_timed_events(messages), longest_delay)
    table.upsert(
        materialize(
            counts.filter(F.col("longest_delay") > parse_duration_seconds(watermark))
        )
    )

    after_df = (
        table.read()
        .withColumn("key", F.struct(*WINDOW_KEY))
        .join(before_df, "key", "left")
    )
    is_updated = F.col("loaded_at") != F.col("old.loaded_at")
    return after_df.select(
        *WINDOW_KEY,
        F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"),
        F.col("old.event_count").alias("old_count"),
        "event_count",
        F.when(F.col("old").isNull(), "inserted")
        .when(is_updated, "updated")
        .otherwise("kept")
        .alias("action"),
    )


def window_stats_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    watermark: str = WATERMARK,
) -> DataFrame:
    """Backfill the window counts table under ``out_dir`` from the archived messages."""
    table = WindowTable(spark, resolve_output_dir(spark, out_dir))
    return backfill_windows(
        read_input(spark, data_dir, "event_messages"), table, watermark
    )
