"""Publish the event log to the event topic."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from jobloom.functions.numeric import finite_or_null
from jobloom.session import resolve_output_dir
from jobloom.sources.inputs import read_input
from jobloom.sources.outputs import write_summary
from jobloom.sources.topics import publish


def with_payload(events: DataFrame) -> DataFrame:
    """Serialize each row into a single-line JSON ``payload`` column, including null fields.

    JSON cannot represent NaN or infinity, so a non-finite ``match_score`` becomes null.
    """
    row = F.struct("*").withField("match_score", finite_or_null(F.col("match_score")))
    return events.withColumn("payload", F.to_json(row, {"ignoreNullFields": "false"}))


def event_topic_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Publish every event log row to ``topic`` (default: a directory under ``out_dir``) and report the count."""
    out_dir = resolve_output_dir(spark, out_dir)
    topic = topic or f"{out_dir}/topics/user-events"
    messages = with_payload(read_input(spark, data_dir, "behavior_events"))
    metrics = Observation()
    publish(messages.observe(metrics, F.count("*").alias("sent")), topic)
    write_summary(
        spark,
        out_dir,
        "event_topic_publish",
        {"topic": topic.partition("?")[0], **metrics.get},
    )
    return messages.select("event_id", "event_type", "timestamp", "payload")
