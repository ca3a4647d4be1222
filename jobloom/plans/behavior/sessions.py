"""Web client session log analysis: funnels, recommendation impressions, and the union with the main event log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobloom.functions.events import (
    APPLY,
    BOOKMARK,
    RECOMMENDATION_SHOWN,
    SEARCH,
    VIEW,
    is_event_type,
)
from jobloom.functions.times import iso_instant
from jobloom.operators.joins import lookup_join
from jobloom.session import materialize
from jobloom.sources.inputs import read_input, read_inputs
from jobloom.sources.schemas import CLIENT_FIELD_NAMES

FUNNEL_STAGES = {
    "searched": SEARCH,
    "shown": RECOMMENDATION_SHOWN,
    "viewed": VIEW,
    "bookmarked": BOOKMARK,
    "applied": APPLY,
}


def unify_events(behavior_events: DataFrame, session_events: DataFrame) -> DataFrame:
    """Union both logs into a common schema, adding ``origin`` and a parsed ``event_time``."""
    client_events = session_events.withColumnsRenamed(CLIENT_FIELD_NAMES).withColumn(
        "origin", F.lit("session")
    )
    all_events = behavior_events.withColumn("origin", F.lit("behavior")).unionByName(
        client_events, allowMissingColumns=True
    )
    return all_events.select(
        "origin",
        "event_id",
        "event_type",
        "user_id",
        "session_id",
        "view_id",
        "job_id",
        "is_ai_recommended",
        "match_score",
        "region",
        "session_duration",
        iso_instant(F.col("timestamp")).alias("event_time"),
    )


def impressions(session_events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per impression of a catalog posting, with its position before and after dropping unmatched ones."""
    shown_events = session_events.filter(
        is_event_type(RECOMMENDATION_SHOWN) & (F.size("recommended_jobs") > 0)
    )
    event_columns = ["event_id", "user_id", "model_version"]
    # Duplicate events share an event_id, so give each list a surrogate key. Materializing keeps it stable on retries.
    list_id = F.monotonically_increasing_id().alias("list_id")
    recommendation_lists = materialize(
        shown_events.select(list_id, *event_columns, "recommended_jobs")
    )
    entries = recommendation_lists.select(
        "list_id",
        *event_columns,
        F.posexplode("recommended_jobs").alias("place", "entry"),
    ).select(
        "list_id", *event_columns, (F.col("place") + 1).alias("list_no"), "entry.*"
    )
    matched_entries = lookup_join(
        entries,
        catalog.select(F.col("id").alias("job_id"), "title", "company"),
        ["job_id"],
    )
    served_position = (
        F.row_number()
        .over(Window.partitionBy("list_id").orderBy("list_no"))
        .alias("served_no")
    )
    return matched_entries.select(
        *event_columns,
        "list_no",
        served_position,
        "job_id",
        "rank",
        "match_score",
        "title",
        "company",
    )


def compute_click_through(session_events: DataFrame) -> DataFrame:
    """Count impressions and their same-session clicks and applies per model version and rank."""
    unique_impressions = (
        session_events.filter(is_event_type(RECOMMENDATION_SHOWN))
        .select("session_id", "model_version", F.inline("recommended_jobs"))
        .filter(F.col("job_id").isNotNull())
        .select("session_id", "job_id", "model_version", "rank")
        .distinct()
    )
    interactions = (
        session_events.filter(is_event_type(VIEW, APPLY) & F.col("is_ai_recommended"))
        .groupBy("session_id", "job_id")
        .agg(
            F.bool_or(is_event_type(VIEW)).alias("clicked"),
            F.bool_or(is_event_type(APPLY)).alias("applied"),
        )
    )
    counts = (
        unique_impressions.join(interactions, ["session_id", "job_id"], "left")
        .groupBy("model_version", "rank")
        .agg(
            F.count("*").alias("impressions"),
            F.count_if("clicked").alias("clicked"),
            F.count_if("applied").alias("applied"),
        )
    )
    return counts.withColumn("click_rate", F.col("clicked") / F.col("impressions"))


def compute_funnel(session_events: DataFrame) -> DataFrame:
    """Count the sessions that reached each of the ``FUNNEL_STAGES``, in any order, per traffic source and device."""
    per_session = session_events.groupBy("session_id").agg(
        F.min("utm_source").alias("utm_source"),
        F.min("device_type").alias("device_type"),
        *(
            F.bool_or(is_event_type(event_type)).alias(stage)
            for stage, event_type in FUNNEL_STAGES.items()
        ),
    )
    counts = per_session.groupBy("utm_source", "device_type").agg(
        F.count("*").alias("sessions"),
        *(F.count_if(stage).alias(stage) for stage in FUNNEL_STAGES),
    )
    return counts.withColumn("apply_rate", F.col("applied") / F.col("sessions"))


def event_schema_unify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the main event log and the web client's log into one typed schema."""
    return unify_events(
        *read_inputs(spark, data_dir, "behavior_events", "session_events")
    )


def recommendation_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the recommendation lists into impression rows enriched with posting details."""
    return impressions(*read_inputs(spark, data_dir, "session_events", "job_catalog"))


def recommendation_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the click-through rate of recommendations by model version and rank."""
    return compute_click_through(read_input(spark, data_dir, "session_events"))


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the search-to-apply session funnel per traffic source and device."""
    return compute_funnel(read_input(spark, data_dir, "session_events"))
