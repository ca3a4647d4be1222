"""Approximate audience metrics from mergeable sketches, whose size does not grow with the log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.functions.events import VIEW, is_event_type
from jobloom.functions.text import date_prefix
from jobloom.sources.inputs import read_input

# 2^14 HyperLogLog registers give a standard error of 0.8%; an accuracy of 2,000 keeps rank error within 0.05%.
_SKETCH_BITS = 14
_PERCENTILE_ACCURACY = 2_000


def reach_by_category(events: DataFrame) -> DataFrame:
    """Count views and estimate distinct viewers per category, by day and over all days (null ``event_date``).

    The overall estimate comes from the union of the daily sketches, so the log is scanned only once.
    """
    daily = (
        events.filter(is_event_type(VIEW))
        .groupBy("category", date_prefix("timestamp").alias("day"))
        .agg(
            F.count("*").alias("views"),
            F.hll_sketch_agg(F.xxhash64("user_id"), _SKETCH_BITS).alias("viewers"),
        )
    )
    periods = daily.withColumn(
        "event_date", F.explode(F.array_distinct(F.array("day", F.lit(None))))
    )
    return periods.groupBy("category", "event_date").agg(
        F.sum("views").alias("views"),
        F.hll_sketch_estimate(F.hll_union_agg("viewers")).alias("approx_users"),
    )


def dwell_percentiles(events: DataFrame) -> DataFrame:
    """Estimate the median and 95th percentile of dwell time per category and recommendation flag."""
    estimates = F.percentile_approx(
        "session_duration", [0.5, 0.95], _PERCENTILE_ACCURACY
    )
    views_with_duration = events.filter(
        is_event_type(VIEW) & F.col("session_duration").isNotNull()
    )
    return views_with_duration.groupBy("category", "is_ai_recommended").agg(
        F.count("*").alias("views"),
        estimates[0].alias("p50_seconds"),
        estimates[1].alias("p95_seconds"),
    )


def audience_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who viewed each job category, per day and overall."""
    return reach_by_category(read_input(spark, data_dir, "behavior_events"))


def dwell_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and 95th percentile of dwell time per job category."""
    return dwell_percentiles(read_input(spark, data_dir, "behavior_events"))
