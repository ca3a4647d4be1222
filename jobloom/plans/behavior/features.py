"""Behaviour metrics aggregated per user, per posting and per view."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.functions.events import APPLY, BOOKMARK, VIEW, count_events, is_event_type
from jobloom.functions.numeric import percent
from jobloom.functions.times import iso_instant, seconds_between
from jobloom.sources.inputs import read_input

USER_FEATURES = (
    "view_count",
    "bookmark_count",
    "apply_count",
    "apply_rate",
    "bookmark_rate",
    "ai_view_ratio",
    "avg_session_duration",
)


def build_user_features(events: DataFrame) -> DataFrame:
    """Compute ``USER_FEATURES`` for each user with at least one view. Rates are fractions of the user's views."""
    view_count = count_events(VIEW)
    per_user = (
        events.filter(is_event_type(VIEW, BOOKMARK, APPLY))
        .groupBy("user_id")
        .agg(
            view_count.alias("view_count"),
            count_events(BOOKMARK).alias("bookmark_count"),
            count_events(APPLY).alias("apply_count"),
            F.try_divide(count_events(APPLY), view_count).alias("apply_rate"),
            F.try_divide(count_events(BOOKMARK), view_count).alias("bookmark_rate"),
            F.try_divide(
                F.count_if(is_event_type(VIEW) & F.col("is_ai_recommended")), view_count
            ).alias("ai_view_ratio"),
            F.coalesce(
                F.avg(F.when(is_event_type(VIEW), F.col("session_duration"))),
                F.lit(0.0),
            ).alias("avg_session_duration"),
        )
    )
    return per_user.filter(F.col("view_count") > 0)


def count_events_per_posting(events: DataFrame) -> DataFrame:
    """Count deduplicated views, bookmarks and applies per ``job_id``, and compute the apply rate as a percentage."""
    is_counted_type = is_event_type(VIEW, BOOKMARK, APPLY)
    # Other event types only keep their posting in the result, so null their fields to deduplicate before the shuffle.
    masked_events = events.select(
        "job_id",
        *(
            F.when(is_counted_type, F.col(name)).alias(name)
            for name in ("event_type", "event_id")
        )
    )
    return (
        masked_events.distinct()
        .groupBy("job_id")
        .agg(
            count_events(VIEW).alias("view_count"),
            count_events(BOOKMARK).alias("bookmark_count"),
            count_events(APPLY).alias("apply_count"),
            F.coalesce(
                percent(count_events(APPLY), count_events(VIEW)), F.lit(0.0)
            ).alias("apply_rate"),
        )
    )


def aggregate_view_outcomes(events: DataFrame) -> DataFrame:
    """Return one row per view with its timestamp and outcomes, using a single aggregation to avoid self-joins."""
    timestamped_events = events.filter(
        is_event_type(VIEW, BOOKMARK, APPLY) & F.col("view_id").isNotNull()
    ).select(
        "view_id", "event_type", iso_instant(F.col("timestamp")).alias("event_time")
    )
    per_view = timestamped_events.groupBy("view_id").agg(
        F.bool_or(is_event_type(VIEW)).alias("viewed"),
        F.bool_or(is_event_type(BOOKMARK)).alias("bookmarked"),
        F.bool_or(is_event_type(APPLY)).alias("applied"),
        F.min(F.when(is_event_type(VIEW), F.col("event_time"))).alias("viewed_at"),
        F.min(F.when(is_event_type(APPLY), F.col("event_time"))).alias("applied_at"),
    )
    seconds_to_apply = seconds_between("viewed_at", "applied_at").alias(
        "seconds_to_apply"
    )
    return per_view.filter("viewed").select(
        "view_id", "viewed_at", "bookmarked", "applied", seconds_to_apply
    )


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-user behaviour features used for segmentation."""
    return build_user_features(read_input(spark, data_dir, "behavior_events"))


def posting_event_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute views, bookmarks, applies and apply rate per posting, ignoring duplicate events."""
    return count_events_per_posting(read_input(spark, data_dir, "behavior_events"))


def view_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bookmark and apply flags and the time to apply for each view."""
    return aggregate_view_outcomes(read_input(spark, data_dir, "behavior_events"))
