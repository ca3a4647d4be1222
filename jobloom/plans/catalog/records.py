"""Parse the import folder's raw lines into records, and count the lines and records that are skipped."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobloom.functions.json_values import as_array, is_object, get_path
from jobloom.functions.text import trim_whitespace
from jobloom.operators.parsing import with_pushdown_barrier, with_parsed_json
from jobloom.plans.catalog.normalize import (
    CRAWLER_PATHS,
    TITLE_PATHS,
    alias_columns,
    crawler_record_columns,
    crawler_record_title,
    feed_columns,
    feed_record_columns,
    feed_record_title,
    with_text_fields,
)
from jobloom.sources.inputs import read_import_lines
from jobloom.sources.schemas import POSTINGS

# A record comes from the crawler if its file name contains one of these words, or it has one of these keys.
CRAWLER_FILE_WORDS = ("job-postings", "scraper")
CRAWLER_MARKER_KEYS = ("company_url", "scraped_at")

BLANK = "blank"
BROKEN = "broken"
EMPTY_LIST = "empty_list"
NOT_AN_OBJECT = "not_an_object"
FEED_RECORD, CRAWLER_RECORD = "feed", "crawler"


def is_kind(*kinds: str) -> Column:
    """Check whether the ``kind`` of a ``parse_line_records`` row is one of ``kinds``."""
    return F.col("kind").isin(*kinds)


def parse_line_records(lines: DataFrame) -> DataFrame:
    """Parse JSON lines into one row per record, with its ``record_no``, ``record`` and ``kind``.

    A line holds one record or an array of records; a line with no records still produces one row.
    The text in ``line`` is retained only for malformed lines.
    """
    text = trim_whitespace("line")
    value = F.col("value")
    record = F.col("record")
    parsed = with_parsed_json(lines, "value", text).select(
        "file_name",
        "line_id",
        F.when(value.isNull(), text).alias("line"),
        F.posexplode_outer(F.coalesce(as_array(value), F.array(value))).alias(
            "place", "record"
        ),
    )
    is_crawler_record = F.col("file_name").rlike("|".join(CRAWLER_FILE_WORDS)) | (
        F.coalesce(*(get_path(record, key) for key in CRAWLER_MARKER_KEYS)).isNotNull()
    )
    kind = (
        F.when(F.col("line") == "", BLANK)
        .when(F.col("line").isNotNull(), BROKEN)
        .when(record.isNull(), EMPTY_LIST)
        .when(~is_object(record), NOT_AN_OBJECT)
        .when(is_crawler_record, CRAWLER_RECORD)
        .otherwise(FEED_RECORD)
    )
    return with_pushdown_barrier(
        parsed, kind=kind, record_no=F.coalesce("place", F.lit(0)) + 1
    ).drop("place")


def normalize_records(records: DataFrame) -> DataFrame:
    """Replace ``record`` in the output of ``parse_line_records`` with a ``posting`` struct of catalog columns.

    ``posting`` is null when the record is not a JSON object.
    """

    def as_struct(columns: dict[str, Column]) -> Column:
        return F.struct(*alias_columns(dict(sorted(columns.items()))))

    typed_feed_record = F.when(
        is_kind(FEED_RECORD), F.col("record").try_cast(StructType.fromDDL(POSTINGS))
    )
    typed = with_pushdown_barrier(records, typed=typed_feed_record)
    prepared = with_text_fields(
        with_pushdown_barrier(typed, nested=as_struct(feed_columns(F.col("typed"))))
    )
    feed_posting = as_struct(feed_record_columns(F.col("nested")))
    crawler_posting = as_struct(crawler_record_columns())
    posting = F.when(is_kind(FEED_RECORD), feed_posting).when(
        is_kind(CRAWLER_RECORD), crawler_posting
    )
    return prepared.withColumn("posting", posting).drop(
        "record", "typed", "nested", "texts"
    )


def compute_file_stats(records: DataFrame, title: Column) -> DataFrame:
    """Count each file's lines (total, blank and malformed), titled records by source, and skipped records."""
    has_title = F.col("titled")
    return (
        records.withColumn("titled", title.isNotNull())
        .groupBy("file_name")
        .agg(
            F.count_if(F.col("record_no") == 1).alias("line_count"),
            F.count_if(is_kind(BLANK)).alias("blank_lines"),
            F.count_if(is_kind(BROKEN)).alias("broken_lines"),
            F.count_if(is_kind(FEED_RECORD) & has_title).alias("dummy_records"),
            F.count_if(is_kind(CRAWLER_RECORD) & has_title).alias("scraper_records"),
            F.count_if(
                is_kind(FEED_RECORD, CRAWLER_RECORD, NOT_AN_OBJECT) & ~has_title
            ).alias("skipped_records"),
        )
    )


def posting_import_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line and record counts for each file in the import folder, without importing anything."""
    records = with_text_fields(
        parse_line_records(read_import_lines(spark, data_dir)), TITLE_PATHS
    )
    title = F.when(is_kind(CRAWLER_RECORD), crawler_record_title()).otherwise(
        feed_record_title()
    )
    return compute_file_stats(records, title)


def scraped_posting_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the import folder's crawler records to catalog columns, each with a stable id."""
    records = parse_line_records(read_import_lines(spark, data_dir)).filter(
        is_kind(CRAWLER_RECORD)
    )
    normalized = with_text_fields(records, CRAWLER_PATHS).select(
        "line_id", "record_no", *alias_columns(crawler_record_columns())
    )
    return normalized.drop(
        "salary", "preferred", "benefits", "process", "source", "view_count"
    )
