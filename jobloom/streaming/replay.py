"""Replay archived messages through the windowed aggregation in arrival order."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.functions.times import parse_duration_seconds, window_start
from jobloom.session import resolve_output_dir
from jobloom.sources import files
from jobloom.sources.inputs import read_input
from jobloom.streaming.messages import decode_timed_events
from jobloom.streaming.runtime import driven_stream
from jobloom.streaming.windows import COUNTED_COLUMNS, WATERMARK, count_closed_windows

REPLAY_BATCH = "30m"


def _stage_by_slot(events: DataFrame, staging_dir: str, batch: str) -> list[int]:
    """Write the events partitioned by arrival slot and return the slots, oldest first."""
    slot = F.unix_seconds(
        window_start("arrived_at", parse_duration_seconds(batch))
    ).alias("slot")
    events.select("message_id", *COUNTED_COLUMNS, slot).write.parquet(
        staging_dir, "append", "slot"
    )
    return sorted(
        int(path.rpartition("=")[2])
        for path in files.glob(events.sparkSession, f"{staging_dir}/slot=*")
    )


def stream_late_event_drop(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    watermark: str = WATERMARK,
    batch: str = REPLAY_BATCH,
) -> DataFrame:
    """Replay archived messages in arrival order, one ``batch`` interval at a time.

    Unlike reading the backlog in a single batch, this drops events that arrive behind the watermark, as the live job
    does. Each slot is delivered as a whole directory, so traffic spikes are still read in parallel. Messages delivered
    by earlier runs are skipped, so a rerun resumes an interrupted replay and picks up newly archived messages.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    run_id = uuid.uuid4().hex
    source_dir = f"{out_dir}/replay/arrived"
    sink_dir = f"{out_dir}/replay/windows"
    files.write_text(spark, f"{source_dir}/_STARTED", "")
    events = decode_timed_events(read_input(spark, data_dir, "event_messages"))
    options = {
        "format": "parquet",
        "schema": events.select("message_id", *COUNTED_COLUMNS).schema,
    }
    delivered = spark.read.load(source_dir, **options, recursiveFileLookup=True)
    counts = count_closed_windows(
        spark.readStream.load(source_dir, **options, recursiveFileLookup=True),
        watermark,
    )

    staging = files.NewFolder(spark, f"{out_dir}/replay/waiting-{run_id}")
    try:
        slots = _stage_by_slot(
            events.join(delivered, "message_id", "left_anti"), staging.path, batch
        )
        writer = counts.writeStream.format("parquet").option("path", sink_dir)
        with driven_stream(spark, "replay", writer, out_dir) as process_available:
            for slot in slots:
                process_available()
                files.rename(
                    spark,
                    f"{staging.path}/slot={slot}",
                    f"{source_dir}/slot{slot}-{run_id}",
                )
    finally:
        staging.discard()
    return spark.read.schema(counts.schema).parquet(sink_dir)
