"""Store crawled openings, keyed by company and page URL. The first parsed record is kept and never updated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.errors import InputError
from jobloom.functions.json_values import (
    is_non_empty_object,
    extract_object_text,
    get_string,
)
from jobloom.functions.numeric import total
from jobloom.functions.times import parse_iso_date
from jobloom.operators.merge import anti_join, upsert_non_null
from jobloom.operators.parsing import with_parsed_json
from jobloom.plans.crawl.pages import DETAIL, LISTING
from jobloom.session import materialize, resolve_output_dir
from jobloom.sources.inputs import read_input
from jobloom.sources.outputs import write_json, write_summary
from jobloom.sources.stored import StoredTable

# Fields requested from the extraction model.
OPENING_FIELDS = (
    "job_title",
    "categories",
    "employment_type",
    "employment_deadline",
    "region",
    "required_skills",
    "experience",
    "education",
    "job_description",
    "requirements",
)
OPENING_KEY = ["company_id", "company_url"]


def with_opening_fields(pages: DataFrame) -> DataFrame:
    """Extract ``OPENING_FIELDS`` from ``model_reply``, with a ``parsed`` flag for non-empty JSON objects."""
    reply = F.col("_reply")
    fields = {name: get_string(reply, name) for name in OPENING_FIELDS}
    fields["employment_deadline"] = parse_iso_date(fields["employment_deadline"])
    replies = with_parsed_json(pages, "_reply", extract_object_text("model_reply"))
    return replies.withColumns({"parsed": is_non_empty_object(reply), **fields}).drop(
        "_reply"
    )


def deduplicate_openings(
    pages: DataFrame, fields: tuple[str, ...] = OPENING_FIELDS
) -> DataFrame:
    """Keep the earliest parsed reply for each opening, and count the later duplicates as ``skipped_count``."""
    parsed_pages = with_opening_fields(
        pages.filter(F.col("page_kind") == DETAIL)
    ).filter("parsed")
    record = F.struct("company_name", *fields, F.col("fetched_at").alias("scraped_at"))
    return (
        parsed_pages.groupBy("company_id", F.col("url").alias("company_url"))
        .agg(
            F.min_by(record, F.struct("fetched_at", "page_id")).alias("first"),
            F.count("*").alias("readings"),
        )
        .select(*OPENING_KEY, "first.*", (F.col("readings") - 1).alias("skipped_count"))
    )


def extract_companies(pages: DataFrame) -> DataFrame:
    """Return the earliest crawled company id and the latest listing URL for each company name."""
    fetch_order = F.struct("fetched_at", "page_id")
    return pages.groupBy("company_name").agg(
        F.min_by("company_id", fetch_order).alias("company_id"),
        F.max_by("url", F.when(F.col("page_kind") == LISTING, fetch_order)).alias(
            "listing_url"
        ),
    )


def count_openings_per_company(openings: DataFrame) -> DataFrame:
    """Count openings per company name, and add the overall total to each row."""
    counts = materialize(
        openings.groupBy("company_name").agg(F.count("*").alias("posting_count"))
    )
    return counts.withColumn("total_count", counts.agg(F.sum("posting_count")).scalar())


def _filter_pages_by_company(pages: DataFrame, company_ids: list[int]) -> DataFrame:
    filtered = pages.filter(F.col("company_id").isin(company_ids))
    unknown_ids = set(company_ids) - {
        row.company_id for row in filtered.select("company_id").distinct().collect()
    }
    if unknown_ids:
        raise InputError(f"Unknown company ids: {sorted(unknown_ids)}")
    return filtered


def store_openings(pages: DataFrame, out_dir: str) -> DataFrame:
    """Upsert companies from ``pages``, insert and back up the new openings, and return all stored openings."""
    spark = pages.sparkSession
    companies = StoredTable(spark, out_dir, "companies")
    companies.merge(
        extract_companies(pages), upsert_non_null, ["company_name"], ["listing_url"]
    )

    table = StoredTable(spark, out_dir, "scraped_postings")
    incoming = materialize(deduplicate_openings(pages))
    new_openings = (
        materialize(anti_join(incoming, table.read(), OPENING_KEY))
        if table.exists()
        else incoming
    )
    # Name the backup after its base snapshot, so a retry after a later failure overwrites the same directory.
    write_json(
        new_openings.drop("skipped_count"),
        f"{out_dir}/scraped_backup/after={table.snapshot() or 'none'}",
    )
    stored = table.merge(new_openings, DataFrame.unionByName)

    saved_count = new_openings.count()
    parsed_count = incoming.agg(total(F.col("skipped_count") + 1)).first()[0]
    reply_count = pages.filter(F.col("page_kind") == DETAIL).count()
    stats = {
        "saved": saved_count,
        "duplicates": parsed_count - saved_count,
        "unparsed": reply_count - parsed_count,
    }
    write_summary(spark, out_dir, "scraped_posting_store", stats)
    return stored


def scraped_posting_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    company_ids: list[int] | None = None,
) -> DataFrame:
    """Deduplicate and store crawled openings, optionally filtered by ``company_ids``, and back up the new ones."""
    pages = read_input(spark, data_dir, "career_pages")
    return store_openings(
        _filter_pages_by_company(pages, company_ids) if company_ids else pages,
        resolve_output_dir(spark, out_dir),
    )


def company_posting_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crawled openings per company and in total."""
    return count_openings_per_company(
        deduplicate_openings(read_input(spark, data_dir, "career_pages"), fields=())
    )
