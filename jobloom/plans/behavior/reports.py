"""Five reports comparing the conversion of recommended and ordinary postings.

Events are counted as logged, without deduplication. An event type missing from a group is reported as null rather
than 0, so that a missing measurement is not mistaken for a rate of zero.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobloom.errors import InputError
from jobloom.functions.events import APPLY, BOOKMARK, VIEW, count_events, is_event_type
from jobloom.functions.numeric import finite_or_null, rounded_percent, total
from jobloom.functions.text import date_prefix
from jobloom.plans.report_runs import Report, run_reports
from jobloom.session import resolve_output_dir
from jobloom.sources.inputs import Input, find_input

# Row labels for recommended, ordinary and unclassified postings, and the short forms used in the daily report.
RECOMMENDED = "AI 추천"
ORDINARY = "일반 공고"
UNCLASSIFIED = "미분류"
RECOMMENDED_SHORT = "AI추천"
ORDINARY_SHORT = "일반"

FLAG = "is_ai_recommended"
REPORT_COLUMNS = (
    "event_type",
    FLAG,
    "view_id",
    "match_score",
    "region",
    "session_duration",
    "timestamp",
)

# Report steps that produce the same result from ``daily_totals`` as from raw events.
STEPS_FROM_TOTALS = (1, 2, 3, 5)


def _metric_definitions() -> dict[str, tuple[Column, Callable[[str], Column]]]:
    """Map each metric name to its aggregate expression and the function that merges its partial aggregates."""
    return {
        **{
            event_type: (count_events(event_type), F.sum)
            for event_type in (VIEW, BOOKMARK, APPLY)
        },
        "timed": (F.count("session_duration"), F.sum),
        "seconds": (F.sum("session_duration"), F.sum),
        "shortest": (F.min("session_duration"), F.min),
        "longest": (F.max("session_duration"), F.max),
    }


def daily_totals(events: DataFrame) -> DataFrame:
    """Pre-aggregate events by type, flag, region and day, so that several reports can share a single scan."""
    day = date_prefix("timestamp").alias("timestamp")
    metrics = (
        agg_expr.alias(f"_{name}")
        for name, (agg_expr, _) in _metric_definitions().items()
    )
    return (
        events.filter(is_event_type(VIEW, BOOKMARK, APPLY))
        .groupBy("event_type", FLAG, "region", day)
        .agg(*metrics)
    )


def _aggregate_metric(events: DataFrame, name: str) -> Column:
    """Return the aggregate expression for metric ``name``. ``events`` may be raw events or ``daily_totals`` output."""
    agg_expr, merge_partials = _metric_definitions()[name]
    return merge_partials(f"_{name}") if f"_{name}" in events.columns else agg_expr


def _count_or_null(events: DataFrame, event_type: str) -> Column:
    return F.nullif(_aggregate_metric(events, event_type), F.lit(0))


def conversion_by_flag(events: DataFrame) -> DataFrame:
    """Compute views, bookmarks, applies and their rates for recommended, ordinary and unclassified postings."""
    counts = (
        events.filter(is_event_type(VIEW, BOOKMARK, APPLY))
        .groupBy(FLAG)
        .agg(
            _count_or_null(events, VIEW).alias("views"),
            _count_or_null(events, BOOKMARK).alias("bookmarks"),
            _count_or_null(events, APPLY).alias("applies"),
        )
    )
    return counts.select(
        F.when(F.col(FLAG), RECOMMENDED)
        .when(~F.col(FLAG), ORDINARY)
        .otherwise(UNCLASSIFIED)
        .alias("label"),
        "views",
        "bookmarks",
        rounded_percent("bookmarks", "views").alias("bookmark_pct"),
        "applies",
        rounded_percent("applies", "views").alias("apply_pct"),
    )


def conversion_by_region(events: DataFrame) -> DataFrame:
    """Compute the apply rate of recommended postings per region, highest first."""
    return (
        events.filter(F.col(FLAG) & is_event_type(VIEW, APPLY))
        .groupBy("region")
        .agg(
            _count_or_null(events, VIEW).alias("ai_views"),
            _count_or_null(events, APPLY).alias("ai_applies"),
        )
        .withColumn("apply_pct", rounded_percent("ai_applies", "ai_views"))
        .orderBy(F.desc("apply_pct"), "region")
    )


def dwell_time_by_flag(events: DataFrame) -> DataFrame:
    """Compute mean, min and max dwell time in seconds per flag. Unclassified views are labelled as ordinary."""
    label = F.when(F.col(FLAG), RECOMMENDED).otherwise(ORDINARY).alias("label")
    per_flag = (
        events.filter(is_event_type(VIEW))
        .groupBy(FLAG, label)
        .agg(
            _aggregate_metric(events, "timed").alias("views"),
            F.round(
                F.try_divide(
                    _aggregate_metric(events, "seconds"),
                    _aggregate_metric(events, "timed"),
                ),
                1,
            ).alias("avg_seconds"),
            _aggregate_metric(events, "shortest").alias("min_seconds"),
            _aggregate_metric(events, "longest").alias("max_seconds"),
        )
    )
    return per_flag.filter(F.col("views") > 0)


def conversion_by_match_score(events: DataFrame) -> DataFrame:
    """Compute the share of recommended views that led to an apply, per match score bucket of width 0.1.

    Applies are attributed to views by ``view_id``; matching on user and posting would count an apply once per
    visit. Events are pre-aggregated by view id and bucket, which reduces a skewed id to a few rows.
    """
    bucket_index = (
        F.floor(finite_or_null(F.col("match_score")) * 10).cast("double").alias("band")
    )
    per_view = (
        events.filter(F.col(FLAG) & is_event_type(VIEW, APPLY))
        .groupBy("view_id", bucket_index)
        .agg(count_events(VIEW).alias("views"), count_events(APPLY).alias("applies"))
    )
    has_apply = F.col("view_id").isNotNull() & (
        F.sum("applies").over(Window.partitionBy("view_id")) > 0
    )
    per_bucket = (
        per_view.withColumn("applied", has_apply)
        .filter(F.col("views") > 0)
        .groupBy("band")
        .agg(
            F.sum("views").alias("views"),
            total(F.when(F.col("applied"), F.col("views"))).alias("applied_views"),
        )
    )
    bucket_label = F.format_string(
        "%.1f~%.1f", F.col("band") / 10, (F.col("band") + 1) / 10
    )
    return per_bucket.orderBy("band").select(
        F.when(F.col("band").isNotNull(), bucket_label).alias("score_bucket"),
        "views",
        "applied_views",
        rounded_percent("applied_views", "views").alias("apply_pct"),
    )


def conversion_by_day(events: DataFrame) -> DataFrame:
    """Compute the daily apply rate of recommended and ordinary postings. Applies count on the day they occur."""
    label = (
        F.when(F.col(FLAG), RECOMMENDED_SHORT).otherwise(ORDINARY_SHORT).alias("label")
    )
    return (
        events.filter(is_event_type(VIEW, APPLY))
        .groupBy(date_prefix("timestamp").alias("event_date"), FLAG)
        .agg(
            label,
            _count_or_null(events, VIEW).alias("views"),
            _count_or_null(events, APPLY).alias("applies"),
        )
        .withColumn("apply_pct", rounded_percent("applies", "views"))
        .orderBy("event_date", FLAG)
    )


def build_behavior_reports(event_log: Input) -> dict[int, Report]:
    """Return the reports by step number. Step 4 rejects legacy logs without view ids, which would show no conversions."""

    def build_match_score_report(events: DataFrame) -> DataFrame:
        if not event_log.has_field("view_id"):
            raise InputError(f"The event log has no view_id field: {event_log}")
        return conversion_by_match_score(events)

    return {
        1: Report("ai_conversion", conversion_by_flag, "views"),
        2: Report("region_conversion", conversion_by_region, "ai_views"),
        3: Report("dwell_time", dwell_time_by_flag, "views"),
        4: Report("match_score_conversion", build_match_score_report, "views"),
        5: Report("daily_conversion", conversion_by_day, "views"),
    }


def _write_report(
    spark: SparkSession, data_dir: str, out_dir: str | None, step: int
) -> DataFrame:
    event_log = find_input(spark, data_dir, "behavior_events")
    return build_behavior_reports(event_log)[step].write(
        event_log.read_required(), resolve_output_dir(spark, out_dir)
    )


def ai_conversion_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the bookmark and apply rates of recommended and ordinary postings."""
    return _write_report(spark, data_dir, out_dir, 1)


def region_conversion_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the apply rate of recommended postings per region."""
    return _write_report(spark, data_dir, out_dir, 2)


def dwell_time_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the dwell time on recommended and ordinary postings."""
    return _write_report(spark, data_dir, out_dir, 3)


def match_score_conversion_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the apply rate of recommended views per match score bucket."""
    return _write_report(spark, data_dir, out_dir, 4)


def daily_conversion_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the daily apply rate of recommended and ordinary postings."""
    return _write_report(spark, data_dir, out_dir, 5)


def behavior_report_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, step: str = "all"
) -> DataFrame:
    """Write all behaviour reports or the one numbered ``step``; ``validate`` only checks the log and counts its rows."""
    event_log = find_input(spark, data_dir, "behavior_events")
    event_log.read_required()
    out_dir = resolve_output_dir(spark, out_dir)
    with event_log.shared(lambda df: df.select(*REPORT_COLUMNS)) as events:
        return run_reports(
            "behavior_report_run",
            build_behavior_reports(event_log),
            step,
            events,
            out_dir,
            counted_as="views",
        )
