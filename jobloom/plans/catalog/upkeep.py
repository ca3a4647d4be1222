"""Catalog maintenance: placeholder id repair, the company name registry and embedding coverage."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.functions.ids import is_placeholder, stable_id
from jobloom.functions.text import is_non_empty
from jobloom.plans.catalog.columns import (
    POSTING_VECTOR_TABLE,
    has_usable_embedding,
    search_text_digest,
)
from jobloom.plans.market.feed import trait
from jobloom.session import resolve_output_dir
from jobloom.sources.inputs import read_input
from jobloom.sources.stored import StoredTable

_FOLDER_NAME_LENGTH = 120


def with_repaired_ids(postings: DataFrame) -> DataFrame:
    """Replace placeholder ids with generated ones, and add ``old_job_id`` and a repair flag per id column.

    A generated id is a hash of the whole row, including ``feed_seq``. It is unique within a feed, differs in the
    next feed, and is deterministic across reruns and task retries.
    """
    row_json = F.to_json(F.struct(*postings.columns))
    job_id = F.col("job_id")
    company_id = F.col("company.id")
    is_job_placeholder = is_placeholder(job_id, "job")
    is_company_placeholder = is_placeholder(company_id, "company")

    def build_company_field(name: str) -> Column:
        return (
            stable_id("company", row_json) if name == "id" else F.col("company")[name]
        ).alias(name)

    repaired_company = F.struct(
        *map(build_company_field, postings.schema["company"].dataType.names)
    )
    return postings.withColumns(
        {
            "job_id": F.when(is_job_placeholder, stable_id("job", row_json)).otherwise(
                job_id
            ),
            "company": F.when(is_company_placeholder, repaired_company).otherwise(
                F.col("company")
            ),
            "old_job_id": job_id,
            "job_id_repaired": is_job_placeholder,
            "company_id_repaired": is_company_placeholder,
        }
    )


def merge_company_names(sources: dict[str, DataFrame]) -> DataFrame:
    """Return each distinct non-empty name in the single-column ``sources``, with its first source and source count."""
    source_dfs = [
        df.toDF("company_name")
        .filter(is_non_empty("company_name"))
        .withColumn("place", F.lit(source_index))
        for source_index, df in enumerate(sources.values())
    ]
    return (
        reduce(DataFrame.union, source_dfs)
        .groupBy("company_name")
        .agg(
            F.get(F.lit(list(sources)), F.min("place")).alias("first_source"),
            F.bit_count(F.bit_or(F.expr("shiftleft(1, place)"))).alias("source_count"),
        )
    )


def coverage_by_source(
    catalog: DataFrame, text_vectors: DataFrame | None = None
) -> DataFrame:
    """Count total and embedded postings per source, and compute the fraction with a usable embedding.

    A stored vector in ``text_vectors`` counts as a usable embedding as long as its posting's text is unchanged.
    """
    has_text_vector = F.lit(False)
    if text_vectors is not None:
        vector_metadata = text_vectors.filter(F.col("vector").isNotNull()).select(
            "id", "text_digest", "encoder"
        )
        catalog = catalog.select("*", search_text_digest()).join(
            vector_metadata, ["id", "text_digest"], "left"
        )
        has_text_vector = F.col("encoder").isNotNull()
    counts = catalog.groupBy("source").agg(
        F.count("*").alias("posting_count"),
        F.count_if(F.col("embedding").isNotNull() | has_text_vector).alias(
            "embedded_count"
        ),
        F.count_if(has_usable_embedding(catalog.sparkSession) | has_text_vector).alias(
            "usable_count"
        ),
    )
    return counts.withColumn("coverage", F.col("usable_count") / F.col("posting_count"))


def posting_id_repair(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replace missing and placeholder ids, and write the feed as JSON Lines partitioned by category."""
    postings = read_input(spark, data_dir, "postings")
    repaired = with_repaired_ids(postings)
    partition_column = F.substring(
        F.url_encode(trait("category")), 1, _FOLDER_NAME_LENGTH
    ).alias("category")
    writer = (
        repaired.select(*postings.columns, partition_column)
        .write.mode("overwrite")
        .partitionBy("category")
    )
    writer.json(
        f"{resolve_output_dir(spark, out_dir)}/repaired/postings",
        ignoreNullFields=False,
    )
    company_id = F.col("company.id").alias("company_id")
    return repaired.select(
        "feed_seq",
        "old_job_id",
        "job_id",
        company_id,
        "job_id_repaired",
        "company_id_repaired",
    )


def company_name_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct company names across the catalog, the feed and the crawler."""
    return merge_company_names(
        {
            "catalog": read_input(spark, data_dir, "job_catalog").select("company"),
            "feed": read_input(spark, data_dir, "postings").select("company.name"),
            "crawler": read_input(spark, data_dir, "career_pages").select(
                "company_name"
            ),
        }
    )


def embedding_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of catalog postings available to vector search, per source."""
    vectors = StoredTable(spark, data_dir, POSTING_VECTOR_TABLE)
    return coverage_by_source(
        read_input(spark, data_dir, "job_catalog"),
        vectors.read() if vectors.exists() else None,
    )
