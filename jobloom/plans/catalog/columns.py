"""Column definitions and expressions shared by the jobs that read the catalog."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.functions.numeric import is_valid_embedding
from jobloom.functions.text import concat_non_empty, trim_whitespace

# Values of the source column, for postings from the feed and from the crawler.
FEED_SOURCE = "dummy"
CRAWLER_SOURCE = "scraper"

DEFAULT_EMBEDDING_SIZE = 64

# Table of embeddings generated from posting text, separate from the catalog's own embedding column.
POSTING_VECTOR_TABLE = "posting_embeddings"

TEXT_COLUMNS = (
    "title",
    "company",
    "location",
    "job_type",
    "occupation",
    "career_type",
    "education",
    "salary",
    "description",
    "requirements",
    "preferred",
    "benefits",
    "process",
    "deadline",
)

# Columns concatenated to form a posting's search text.
SEARCH_TEXT_COLUMNS = (
    "title",
    "job_type",
    "occupation",
    "career_type",
    "location",
    "description",
    "requirements",
    "preferred",
)


def search_text() -> Column:
    """Concatenate a posting's searchable columns into one string, which is empty if they contain no text."""
    return trim_whitespace(concat_non_empty(" ", *SEARCH_TEXT_COLUMNS)).alias(
        "search_text"
    )


def search_text_digest() -> Column:
    """Return the MD5 hash of the search text, used to detect stale embeddings."""
    return F.md5(search_text()).alias("text_digest")


def newest_first() -> list[Column]:
    """Return the sort order for postings that are not ranked by score: newest first, with ties broken by id."""
    return [F.desc("created_at"), F.asc("id")]


def has_usable_embedding(spark: SparkSession) -> Column:
    """Whether a row's ``embedding`` can be searched. Its size is the setting ``spark.jobloom.embeddingSize``."""
    embedding_size = spark.conf.get(
        "spark.jobloom.embeddingSize", str(DEFAULT_EMBEDDING_SIZE)
    )
    return is_valid_embedding("embedding", int(embedding_size))


def select_usable_vectors(
    df: DataFrame, id_column: str, *extra_columns: Column | str
) -> DataFrame:
    """Select rows with a valid ``embedding`` as ``id`` and ``vector`` columns for nearest neighbour search."""
    valid_df = df.filter(has_usable_embedding(df.sparkSession))
    return valid_df.select(
        F.col(id_column).alias("id"), F.col("embedding").alias("vector"), *extra_columns
    )
