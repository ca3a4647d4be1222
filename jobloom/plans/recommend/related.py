"""Similar job posting recommendations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.functions.ids import stable_id
from jobloom.operators.joins import lookup_join
from jobloom.operators.neighbours import nearest, nearest_approx
from jobloom.operators.ranking import collect_ranked_list, top_per_group
from jobloom.plans.catalog.columns import newest_first, select_usable_vectors
from jobloom.session import materialize, resolve_output_dir
from jobloom.sources.inputs import find_input, read_input
from jobloom.sources.stored import StoredTable

RELATED_POSTINGS = 5
DETAIL_PAGE_POSTINGS = 6
RELATION_TABLE = "job_relations"


def _to_relations(neighbours: DataFrame) -> DataFrame:
    """Map nearest neighbours to the relation schema, dropping pairs with non-positive similarity as unrelated."""
    return neighbours.filter(F.col("score") > 0).select(
        F.col("query_id").alias("job_id"),
        F.col("id").alias("related_job_id"),
        "rank",
        F.col("score").alias("similarity_score"),
    )


def store_relations(neighbours: DataFrame, out_dir: str) -> DataFrame:
    """Overwrite the relation table with the ``neighbours`` of every posting."""
    relations = _to_relations(neighbours).select(
        stable_id("rel", "job_id", "related_job_id").alias("id"), "*"
    )
    return StoredTable(neighbours.sparkSession, out_dir, RELATION_TABLE).replace(
        relations
    )


def find_newest_of_same_type(
    postings: DataFrame, catalog: DataFrame, k: int
) -> DataFrame:
    """Return the ``k`` newest other postings of the same job type for each posting, using null-safe matching."""
    type_key = F.struct("job_type").alias("type")
    newest = top_per_group(
        catalog.select(type_key, "created_at", "id"), ["type"], newest_first(), k + 1
    )
    ids_by_type = newest.groupBy("type").agg(
        collect_ranked_list("id")["id"].alias("newest")
    )
    candidates = lookup_join(
        postings.select(F.col("id").alias("query_id"), type_key), ids_by_type, ["type"]
    )
    other_ids = F.slice(F.array_remove("newest", F.col("query_id")), 1, k)
    return candidates.select(
        "query_id", F.posexplode(other_ids).alias("rank", "id")
    ).withColumn("rank", F.col("rank") + 1)


def find_similar_postings(
    catalog: DataFrame, k: int = DETAIL_PAGE_POSTINGS
) -> DataFrame:
    """Return each posting's ``k`` nearest neighbours, or the newest postings of its job type if it has none."""
    vectors = select_usable_vectors(catalog, "id")
    by_vector = materialize(nearest(vectors, vectors, k, exclude_self=True))
    matched_ids = by_vector.filter(F.col("rank") == 1).select(
        F.col("query_id").alias("id")
    )
    unmatched = materialize(
        catalog.select("id", "job_type").join(matched_ids, "id", "left_anti")
    )
    by_type = materialize(find_newest_of_same_type(unmatched, catalog, k))
    similar = by_vector.withColumn("method", F.lit("vector")).unionByName(
        by_type.withColumn("method", F.lit("same_type")), allowMissingColumns=True
    )
    return lookup_join(similar, catalog.select("id", "title"), ["id"]).select(
        F.col("query_id").alias("job_id"),
        F.col("id").alias("similar_job_id"),
        "rank",
        "method",
        "score",
        "title",
    )


def job_relations_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = RELATED_POSTINGS,
) -> DataFrame:
    """Overwrite the relation table with the exact ``k`` nearest neighbours of every posting."""
    vectors = select_usable_vectors(
        find_input(spark, data_dir, "job_catalog").read_required(), "id"
    )
    return store_relations(
        nearest(vectors, vectors, k, exclude_self=True),
        resolve_output_dir(spark, out_dir),
    )


def job_relations_approx(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    k: int = RELATED_POSTINGS,
    recall: float = 0.95,
) -> DataFrame:
    """Overwrite the relation table using approximate nearest neighbour search with a target ``recall``."""
    vectors = select_usable_vectors(read_input(spark, data_dir, "job_catalog"), "id")
    neighbours = nearest_approx(vectors, vectors, k, recall, exclude_self=True)
    return store_relations(neighbours, resolve_output_dir(spark, out_dir)).drop("id")


def similar_postings_with_fallback(
    spark: SparkSession, data_dir: str, k: int = DETAIL_PAGE_POSTINGS
) -> DataFrame:
    """Find similar postings for each detail page by vector search, falling back to the newest of the same job type."""
    return find_similar_postings(read_input(spark, data_dir, "job_catalog"), k)
