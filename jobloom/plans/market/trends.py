"""The six market trend reports. Each takes ``posting_traits`` output and counts feed rows without deduplication."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.functions.numeric import rounded_percent
from jobloom.functions.text import date_prefix, is_non_empty
from jobloom.operators.ranking import top_overall
from jobloom.plans.market.feed import posting_traits
from jobloom.plans.report_runs import Report, run_reports
from jobloom.session import materialize, resolve_output_dir
from jobloom.sources.inputs import find_input, read_input

TOP_SKILLS = 20
WON_PER_SALARY_UNIT = 10_000


def _posting_count() -> Column:
    return F.count("*").alias("posting_count")


def postings_by_category(traits: DataFrame) -> DataFrame:
    """Count postings per category, sorted by descending count."""
    return (
        traits.groupBy("category")
        .agg(_posting_count())
        .orderBy(F.desc("posting_count"), "category")
    )


def top_skills(traits: DataFrame, limit: int = TOP_SKILLS) -> DataFrame:
    """Return the top ``limit`` skills, ranked by mention count."""
    mentions = traits.select(F.explode("skills").alias("skill")).filter(
        is_non_empty("skill")
    )
    counts = mentions.groupBy("skill").agg(F.count("*").alias("mention_count"))
    return top_overall(counts, [F.desc("mention_count"), "skill"], limit)


def salary_by_category(traits: DataFrame) -> DataFrame:
    """Compute the mean salary range per category, in units of 10,000 won, over postings with both bounds positive."""
    salary_min = F.col("salary_min")
    salary_max = F.col("salary_max")
    amounts = {
        "avg_min": salary_min,
        "avg_max": salary_max,
        "avg_mid": (salary_min.cast("double") + salary_max) / 2,
    }
    means = [
        F.round(F.avg(amount) / WON_PER_SALARY_UNIT).alias(name)
        for name, amount in amounts.items()
    ]
    with_salary = traits.filter((salary_min > 0) & (salary_max > 0))
    return (
        with_salary.groupBy("category")
        .agg(_posting_count(), *means)
        .orderBy(F.desc("avg_mid"), "category")
    )


def region_shares(traits: DataFrame) -> DataFrame:
    """Compute each region's posting count and share. The denominator includes postings with a null region."""
    counts = materialize(traits.groupBy("region").agg(_posting_count()))
    total_count = counts.agg(F.sum("posting_count")).scalar()
    shares = counts.dropna(subset="region").withColumn(
        "share_pct", rounded_percent("posting_count", total_count)
    )
    return shares.orderBy(F.desc("posting_count"), "region")


def careers_by_company_size(traits: DataFrame) -> DataFrame:
    """Count postings per career type and company size, where both are non-null."""
    group_keys = ["career_type", "company_size"]
    grouped = traits.filter(
        F.col("career_type").isNotNull() & F.col("company_size").isNotNull()
    ).groupBy(*group_keys)
    return grouped.agg(_posting_count()).orderBy(
        "career_type", F.desc("posting_count"), "company_size"
    )


def postings_by_day(traits: DataFrame) -> DataFrame:
    """Count new postings per day and category."""
    with_date = traits.filter(F.col("posted_at").isNotNull())
    counts = with_date.groupBy(
        date_prefix("posted_at").alias("posted_date"), "category"
    ).agg(_posting_count())
    return counts.orderBy("posted_date", F.desc("posting_count"), "category")


TREND_REPORTS = {
    1: Report("category_distribution", postings_by_category, "posting_count"),
    2: Report("top_skills", top_skills, "mention_count"),
    3: Report("salary_by_category", salary_by_category, "posting_count"),
    4: Report("region_share", region_shares, "posting_count"),
    5: Report("career_by_company_size", careers_by_company_size, "posting_count"),
    6: Report("daily_postings", postings_by_day, "posting_count"),
}


def _write_report(
    spark: SparkSession, data_dir: str, out_dir: str | None, step: int
) -> DataFrame:
    traits = posting_traits(read_input(spark, data_dir, "postings"))
    return TREND_REPORTS[step].write(traits, resolve_output_dir(spark, out_dir))


def category_distribution_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the number of postings per job category."""
    return _write_report(spark, data_dir, out_dir, 1)


def top_skills_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the top 20 skills by mention count."""
    return _write_report(spark, data_dir, out_dir, 2)


def salary_by_category_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the mean salary range per job category."""
    return _write_report(spark, data_dir, out_dir, 3)


def region_share_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the number and share of postings per region."""
    return _write_report(spark, data_dir, out_dir, 4)


def career_by_company_size_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the number of postings per career type and company size."""
    return _write_report(spark, data_dir, out_dir, 5)


def daily_postings_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the number of new postings per day and job category."""
    return _write_report(spark, data_dir, out_dir, 6)


def posting_trend_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, step: str = "all"
) -> DataFrame:
    """Write all trend reports or the one numbered ``step``; ``validate`` only checks the feed and counts its rows."""
    out_dir = resolve_output_dir(spark, out_dir)
    with find_input(spark, data_dir, "postings").shared(posting_traits) as traits:
        return run_reports(
            "posting_trend_run",
            TREND_REPORTS,
            step,
            traits,
            out_dir,
            counted_as="counted",
        )
