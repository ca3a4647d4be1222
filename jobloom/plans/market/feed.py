"""Flattened views of the nested posting feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobloom.operators.ranking import first_per_group

# Nested field paths of the posting attributes used in analyses.
ATTRIBUTE_PATHS = {
    "category": "position.job_category.mid",
    "career_type": "position.career.type",
    "company_size": "company.size",
    "region": "work_condition.location.sido",
    "salary_min": "work_condition.salary.min",
    "salary_max": "work_condition.salary.max",
    "skills": "skills",
    "posted_at": "dates.posted_at",
}
ANALYZED_COLUMNS = (
    "feed_seq",
    "job_id",
    "company",
    "position",
    "work_condition",
    "skills",
    "dates",
)


def trait(name: str) -> Column:
    """Return the nested field at ``ATTRIBUTE_PATHS[name]``, aliased as ``name``."""
    return F.col(ATTRIBUTE_PATHS[name]).alias(name)


def posting_traits(postings: DataFrame) -> DataFrame:
    """Select the flattened attributes of every feed row, including duplicates and revisions."""
    return postings.select(*map(trait, ATTRIBUTE_PATHS))


def get_latest_postings(postings: DataFrame, *columns: Column) -> DataFrame:
    """Return ``job_id`` and ``columns`` from the latest revision of each posting with a non-null ID.

    Ordering falls back to ``dates.updated_at`` when the files have no ``feed_seq``.
    """
    revisions = postings.filter(F.col("job_id").isNotNull()).select(
        "job_id",
        *columns,
        F.col("feed_seq").alias("_seq"),
        F.col("dates.updated_at").alias("_updated")
    )
    return first_per_group(
        revisions, ["job_id"], [F.desc("_seq"), F.desc("_updated")]
    ).drop("_seq", "_updated")
