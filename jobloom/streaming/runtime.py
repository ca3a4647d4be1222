"""Start streaming queries and await their termination."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from jobloom.functions.times import parse_duration_seconds, add_seconds
from jobloom.sources.inputs import find_input
from jobloom.sources.outputs import write_summary
from jobloom.sources.topics import subscribe

TRIGGER_SECONDS = 30
BATCH_BYTES_PER_CORE = 512 * 1024 * 1024
CLOCK_LEAD_SECONDS = 720_000 * 86_400

# For state that grows with event volume: RocksDB keeps it on executor disk, and each batch uploads only a changelog.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_POLL_SECONDS = 1
_STARTING = threading.Lock()


def get_backlog_batch_bytes(spark: SparkSession) -> int:
    """Return the backlog bytes to read per micro-batch, for jobs whose result does not depend on batch boundaries."""
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def read_message_stream(
    spark: SparkSession,
    data_dir: str,
    topic: str | None,
    start: str = "earliest",
    at_once: bool = False,
) -> DataFrame:
    """Stream event messages from ``topic``, or from the ``event_messages`` input if no topic is given.

    Unless ``at_once`` is set, a file backlog is read in size-limited batches so that progress is checkpointed.
    """
    batch_bytes = None if at_once else get_backlog_batch_bytes(spark)
    if topic:
        return subscribe(spark, topic, start, batch_bytes)
    return find_input(spark, data_dir, "event_messages").read_stream(batch_bytes)


def with_watermark_column(
    events: DataFrame, time_column: str, watermark_column: str, watermark: str
) -> DataFrame:
    """Add ``watermark_column`` as ``time_column`` plus ``CLOCK_LEAD_SECONDS`` and set the watermark on it.

    Spark's watermark starts at the Unix epoch, so without the offset even the first batch would drop events from
    devices whose clock is unset.
    """
    shifted = events.withColumn(
        watermark_column, add_seconds(time_column, CLOCK_LEAD_SECONDS)
    )
    return shifted.withWatermark(
        watermark_column, f"{parse_duration_seconds(watermark)} seconds"
    )


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set on the session. A query copies them when it starts."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    try:
        for name in unset_keys:
            spark.conf.set(name, settings[name])
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


def _get_recent_metrics(query: StreamingQuery) -> dict:
    """Count batches, input rows and rows dropped by the watermark. Covers only the batches in ``recentProgress``."""
    batches = query.recentProgress
    return {
        "batches": len(batches),
        "input_rows": sum(batch.numInputRows for batch in batches),
        "late_rows": sum(
            operator.numRowsDroppedByWatermark
            for batch in batches
            for operator in batch.stateOperators
        ),
    }


def _start(
    spark: SparkSession,
    name: str,
    writer: DataStreamWriter,
    out_dir: str,
    settings: dict[str, str] | None = None,
) -> StreamingQuery:
    """Start a query with its own checkpoint.

    The number of state partitions is fixed for the lifetime of a checkpoint, so it defaults to the core count.
    """
    settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    } | (settings or {})
    with _STARTING, _use_default_settings(spark, settings):
        return writer.start(checkpointLocation=f"{out_dir}/checkpoints/{name}")


@contextmanager
def driven_stream(
    spark: SparkSession, name: str, writer: DataStreamWriter, out_dir: str
) -> Iterator[Callable]:
    """Run a query while the caller supplies its input.

    Yields a function that blocks until all available input has been processed.
    """

    def process_available() -> None:
        # Call twice: the first call may return after a source poll that started before the latest input arrived.
        query.processAllAvailable()
        query.processAllAvailable()

    query = _start(spark, name, writer, out_dir)
    try:
        yield process_available
        process_available()
        write_summary(spark, out_dir, f"stream_{name}", _get_recent_metrics(query))
    finally:
        query.stop()


def run_streams(
    spark: SparkSession,
    writers: dict[str, DataStreamWriter],
    out_dir: str,
    live: bool = False,
    settings: dict[str, str] | None = None,
) -> None:
    """Run each writer as a streaming query with its own checkpoint.

    If ``live``, the queries run concurrently until one stops. Otherwise they process all available input sequentially.
    The first failure stops the other queries and is raised. Session settings take precedence over ``settings``.
    """
    trigger = (
        {"processingTime": f"{TRIGGER_SECONDS} seconds"}
        if live
        else {"availableNow": True}
    )
    queries: list[StreamingQuery] = []
    try:
        for name, writer in writers.items():
            queries.append(
                _start(spark, name, writer.trigger(**trigger), out_dir, settings)
            )
            if not live:
                queries[-1].awaitTermination()
        while not any(query.awaitTermination(_POLL_SECONDS) for query in queries):
            continue
        for name, query in zip(writers, queries):
            write_summary(spark, out_dir, f"stream_{name}", _get_recent_metrics(query))
    finally:
        for query in queries:
            query.stop()


def get_streaming_query_id(spark: SparkSession) -> str:
    """Return the query ID, which is stable for the lifetime of its checkpoint. Call from inside ``foreachBatch``."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")
