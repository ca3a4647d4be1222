"""Batch reports on message delivery delay, used to choose the watermark for the realtime job."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobloom.functions.numeric import total
from jobloom.functions.times import add_seconds, seconds_between, window_start
from jobloom.operators.statistics import nearest_rank_percentiles
from jobloom.session import materialize
from jobloom.sources.inputs import read_input
from jobloom.streaming.messages import decode_timed_events
from jobloom.streaming.runtime import TRIGGER_SECONDS
from jobloom.streaming.windows import WINDOW_SECONDS

CANDIDATE_WATERMARKS = (30, 60, 120)


def summarize_delays_by_type(messages: DataFrame) -> DataFrame:
    """Summarize delivery delay in seconds per event type: count, mean, exact p50 and p95, min and max."""
    # Wrap the join key in a struct so that a null event type still matches in the join.
    type_key = F.struct("event_type").alias("kind")
    delay = seconds_between("event_time", "arrived_at").alias("seconds")
    delays = materialize(
        decode_timed_events(messages).select("message_id", type_key, delay)
    )
    stats = delays.groupBy("kind").agg(
        F.count("*").alias("message_count"),
        F.avg("seconds").alias("mean"),
        F.min("seconds").alias("min"),
        F.max("seconds").alias("max"),
    )
    summary = stats.join(
        nearest_rank_percentiles(delays, "kind", "seconds", "message_id", (50, 95)),
        "kind",
    )
    delay_columns = [
        F.col(name).alias(f"{name}_seconds")
        for name in ("mean", "p50", "p95", "min", "max")
    ]
    return summary.select("kind.event_type", "message_count", *delay_columns)


def _assign_trigger_slots(messages: DataFrame) -> DataFrame:
    """Return each event's time, the start of the ``trigger`` interval it arrived in, and its ``window_end``."""
    window_end = add_seconds(
        window_start("event_time", WINDOW_SECONDS), WINDOW_SECONDS
    ).alias("window_end")
    trigger = window_start("arrived_at", TRIGGER_SECONDS).alias("trigger")
    return decode_timed_events(messages).select("event_time", trigger, window_end)


def _compute_preceding_max(rows: DataFrame, slot: Column, value: Column) -> DataFrame:
    """For each ``slot`` (in seconds), return the maximum ``value`` over all earlier slots as ``before``.

    The running maximum is computed in two stages, within each day and across days, so that no task holds more
    than one day of slots or one row per day.
    """
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    slots = rows.groupBy(slot.alias("slot"), F.floor(slot / 86_400).alias("day")).agg(
        F.max(value).alias("within")
    )
    days = slots.groupBy("day").agg(
        F.max(F.max("within")).over(preceding.orderBy("day")).alias("before_day")
    )
    intraday_max = F.max("within").over(preceding.partitionBy("day").orderBy("slot"))
    return slots.join(days, "day").select(
        "slot", F.greatest(intraday_max, "before_day").alias("before")
    )


def count_watermark_drops(
    messages: DataFrame, watermarks: Sequence[int] = CANDIDATE_WATERMARKS
) -> DataFrame:
    """For each watermark (in seconds), count messages whose window is already closed when their trigger fires."""
    grouped = _assign_trigger_slots(messages).groupBy("trigger", "window_end")
    arrivals = materialize(
        grouped.agg(F.count("*").alias("messages"), F.max("event_time").alias("latest"))
    )
    max_event_times = _compute_preceding_max(
        arrivals, F.unix_seconds("trigger"), F.col("latest")
    ).select(
        F.timestamp_seconds("slot").alias("trigger"), F.col("before").alias("seen")
    )
    drop_counts = [
        F.struct(
            F.lit(seconds).alias("watermark_seconds"),
            total("messages").alias("message_count"),
            total(
                F.when(
                    add_seconds("window_end", seconds) <= F.col("seen"),
                    F.col("messages"),
                )
            ).alias("late_count"),
        )
        for seconds in watermarks
    ]
    report = (
        arrivals.join(max_event_times, "trigger")
        .agg(F.array(*drop_counts).alias("losses"))
        .select(F.inline("losses"))
    )
    return report.withColumn("late_share", F.try_divide("late_count", "message_count"))


def delivery_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long events take to reach the collector, with exact percentiles per event type."""
    return summarize_delays_by_type(read_input(spark, data_dir, "event_messages"))


def watermark_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many events the realtime job would drop with a watermark of 30, 60 or 120 seconds."""
    return count_watermark_drops(read_input(spark, data_dir, "event_messages"))
