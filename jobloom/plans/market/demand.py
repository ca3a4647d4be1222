"""Posting counts and engagement by facet and skill, based on the latest revision of each posting."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.functions.events import APPLY, VIEW, is_event_type
from jobloom.functions.numeric import percent, total
from jobloom.functions.text import array_distinct_non_empty
from jobloom.plans.behavior.features import count_events_per_posting
from jobloom.plans.market.feed import get_latest_postings, trait
from jobloom.sources.inputs import read_input, read_inputs


def _explode_with_null(values: Column | str) -> Column:
    return F.explode(F.concat(array_distinct_non_empty(values), F.array(F.lit(None))))


def compute_facet_counts(postings: DataFrame) -> DataFrame:
    """Count the postings matching each combination of region, career type and skill; null means no filter.

    The region and career type rollups are computed by exploding the aggregated counts rather than the postings.
    """
    facets = ["region", "career_type", "skill"]
    latest = get_latest_postings(
        postings, trait("region"), trait("career_type"), trait("skills")
    )
    return (
        latest.withColumn("skill", _explode_with_null("skills"))
        .groupBy(*facets)
        .count()
        .withColumn("region", _explode_with_null(F.array("region")))
        .withColumn("career_type", _explode_with_null(F.array("career_type")))
        .groupBy(*facets)
        .agg(F.sum("count").alias("posting_count"))
    )


def filter_feed(
    postings: DataFrame, region: str | None, career_type: str | None, skill: str | None
) -> DataFrame:
    """Return the nested postings whose latest revision exactly matches the given filters.

    A non-matching revision can still supersede a matching one, so it is shuffled too, but without its payload.
    """
    condition = F.lit(True)
    if region:
        condition &= trait("region") == region
    if career_type:
        condition &= trait("career_type") == career_type
    if skill:
        condition &= F.array_contains("skills", skill)
    latest = get_latest_postings(
        postings, F.when(condition, F.struct(*postings.columns)).alias("posting")
    )
    return latest.filter(F.col("posting").isNotNull()).select("posting.*")


def conversion_by_skill(postings: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the posting count, views, applications and conversion rate for each required skill."""
    event_counts = count_events_per_posting(events.filter(is_event_type(VIEW, APPLY)))
    per_posting = get_latest_postings(
        postings, array_distinct_non_empty("skills").alias("skills")
    ).join(event_counts, "job_id", "left")
    per_skill = (
        per_posting.withColumn("skill", F.explode("skills"))
        .groupBy("skill")
        .agg(
            F.count("*").alias("posting_count"),
            total("view_count").alias("views"),
            total("apply_count").alias("applies"),
        )
    )
    return per_skill.withColumn("apply_pct", percent("applies", "views"))


def posting_facet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings for every combination of the region, career type and skill filters."""
    return compute_facet_counts(read_input(spark, data_dir, "postings"))


def posting_feed_filter(
    spark: SparkSession,
    data_dir: str,
    region: str | None = None,
    career_type: str | None = None,
    skill: str | None = None,
) -> DataFrame:
    """Return the latest revision of each posting, filtered by region, career type and skill."""
    return filter_feed(
        read_input(spark, data_dir, "postings"), region, career_type, skill
    )


def skill_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the demand for each skill with user engagement on its postings."""
    return conversion_by_skill(
        *read_inputs(spark, data_dir, "postings", "behavior_events")
    )
