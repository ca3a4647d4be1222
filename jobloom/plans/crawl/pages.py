"""Extract links and text from fetched pages. All transformations are narrow, so no shuffle is needed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.functions.markup import extract_links, url_host, visible_text
from jobloom.operators.parsing import with_pushdown_barrier
from jobloom.session import materialize, resolve_output_dir
from jobloom.sources.inputs import read_input
from jobloom.sources.outputs import write_report

LISTING, DETAIL = "listing", "detail"

# URL keywords that identify an opening, the maximum links per listing, and the maximum characters of page text.
OPENING_WORDS = (
    "job",
    "recruit",
    "career",
    "position",
    "posting",
    "opening",
    "공고",
    "채용",
    "jd",
)
LINKS_PER_LISTING = 30
PAGE_TEXT_LENGTH = 6_000


def _filter_fetched_pages(pages: DataFrame, kind: str) -> DataFrame:
    return pages.filter((F.col("page_kind") == kind) & F.col("html").isNotNull())


def with_opening_links(pages: DataFrame, limit: int = LINKS_PER_LISTING) -> DataFrame:
    """Return fetched listing pages with the first ``limit`` distinct same-site ``links`` that look like openings."""

    def is_opening_link(link: Column) -> Column:
        is_internal = (
            link.startswith("http")
            & link.contains(F.col("host"))
            & (link != F.col("url"))
        )
        return is_internal & link.rlike(f"(?i){'|'.join(OPENING_WORDS)}")

    listings = with_pushdown_barrier(
        _filter_fetched_pages(pages, LISTING),
        host=url_host("url"),
        links=extract_links("html", "url"),
    )
    opening_links = F.slice(
        F.array_distinct(F.filter("links", is_opening_link)), 1, limit
    )
    return listings.withColumn("links", opening_links).drop("host")


def with_visible_text(pages: DataFrame) -> DataFrame:
    """Return fetched detail pages with their full visible ``text``, dropping pages that have none."""
    return with_pushdown_barrier(
        _filter_fetched_pages(pages, DETAIL), text=visible_text("html")
    ).filter(F.col("text") != "")


def career_link_harvest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the links to openings from each listing page, and report the pages that have none."""
    listings = with_opening_links(read_input(spark, data_dir, "career_pages"))
    listings = materialize(listings.select("page_id", "company_id", "url", "links"))
    listings_without_links = listings.filter(F.size("links") == 0).drop("links")
    write_report(
        listings_without_links,
        resolve_output_dir(spark, out_dir),
        "listings_without_links",
    )
    links = listings.select(
        "page_id", "company_id", F.posexplode("links").alias("link_no", "link")
    )
    return links.withColumn("link_no", F.col("link_no") + 1)


def career_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetched job page's visible text, truncated to fit a small model's context, and its full length."""
    pages = with_visible_text(read_input(spark, data_dir, "career_pages"))
    page_text = F.substring("text", 1, PAGE_TEXT_LENGTH).alias("page_text")
    return pages.select(
        "page_id", "url", F.length("text").alias("text_length"), page_text
    )
