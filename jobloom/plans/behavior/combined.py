"""Reports over the combined event log: daily files and ingested messages, in both event naming conventions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.errors import InputError
from jobloom.functions.events import APPLY, BOOKMARK, VIEW, count_events, is_event_type
from jobloom.functions.text import date_prefix
from jobloom.plans.behavior.reports import FLAG, build_behavior_reports
from jobloom.plans.report_runs import run_reports
from jobloom.session import resolve_output_dir
from jobloom.sources.inputs import (
    EVENT_LOG,
    INGESTED,
    Input,
    find_sources,
    find_ingested_log_sources,
)
from jobloom.sources.outputs import write_report
from jobloom.streaming.ingest import event_log_ingest

# Web client events have no view id, so the report that joins views to applies is skipped.
_STEPS = (1, 2, 3, 5)
_COLUMNS = ("event_type", FLAG, "region", "session_duration", "timestamp")


def compute_daily_regional_metrics(events: DataFrame) -> DataFrame:
    """Compute funnel event counts, apply rate and mean dwell time per day, region and recommendation flag."""
    funnel_events = events.filter(is_event_type(VIEW, BOOKMARK, APPLY))
    return funnel_events.groupBy(
        date_prefix("timestamp").alias("event_date"), "region", FLAG
    ).agg(
        count_events(VIEW).alias("views"),
        count_events(BOOKMARK).alias("bookmarks"),
        count_events(APPLY).alias("applies"),
        (F.try_divide(count_events(APPLY), count_events(VIEW)) * 100).alias(
            "apply_pct"
        ),
        F.avg(F.when(is_event_type(VIEW), F.col("session_duration"))).alias(
            "avg_seconds"
        ),
    )


def combined_log_report_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest pending messages, then report conversion and dwell time across all logs.

    The main log, the web client log and the messages are each optional, but at least one event is required.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    sources = list(find_sources(spark, data_dir, EVENT_LOG))
    sources += [
        source._replace(both_spellings=True)
        for source in find_sources(spark, data_dir, "session_events")
    ]
    if find_sources(spark, data_dir, "event_messages"):
        event_log_ingest(spark, data_dir, out_dir)
        sources = [
            *(source for source in sources if source.kind != INGESTED),
            *find_ingested_log_sources(spark, out_dir),
        ]
    if not sources:
        raise InputError(f"No file of any event log in {data_dir}")
    event_log = Input(spark, EVENT_LOG, tuple(sources))
    with event_log.shared(lambda df: df.select(*_COLUMNS)) as events:
        if not events.row_count:
            raise InputError(f"The combined log has no rows: {event_log}")
        reports = {step: build_behavior_reports(event_log)[step] for step in _STEPS}
        run_reports(
            "combined_log_report_run",
            reports,
            "all",
            events,
            out_dir,
            counted_as="views",
        )
        return write_report(
            compute_daily_regional_metrics(events.rows), out_dir, "combined_log"
        )
