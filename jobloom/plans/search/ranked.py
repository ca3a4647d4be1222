"""Ranked search: BM25 keyword search, vector search, and vector search with a keyword fallback."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobloom.functions.text import is_non_empty, terms
from jobloom.operators.bm25 import Field, best_field_bm25
from jobloom.operators.neighbours import nearest
from jobloom.plans.catalog.columns import SEARCH_TEXT_COLUMNS, select_usable_vectors
from jobloom.plans.search.listing import EXACT_FILTERS
from jobloom.session import materialize
from jobloom.sources.inputs import read_inputs

KEYWORD = "keyword"
NEURAL = "neural"
HYBRID = "hybrid"

# Search fields and their boosts. search_text combines _OWN_FIELDS with the remaining search text columns.
_OWN_FIELDS = ("title", "description", "requirements")
SEARCH_FIELDS = (
    Field("title", 3.0, ("title",)),
    Field("company", 2.0, ("company",)),
    Field("description", 1.0, ("description",)),
    Field("requirements", 1.0, ("requirements",)),
    Field("search_text", 1.0, (*_OWN_FIELDS, "remainder")),
)
RANKED_HITS = 5
VECTOR_HITS = 10


def _exact_match_terms(text: str) -> Column:
    """Return the whole value as a single-term array, prefixed with "=" so it cannot collide with a regular term."""
    return F.when(is_non_empty(text), F.array(F.concat(F.lit("="), text))).otherwise(
        F.array()
    )


def to_search_hits(ranked: DataFrame) -> DataFrame:
    """Map ranked postings to the search result schema."""
    return ranked.select("query_id", F.col("id").alias("job_id"), "rank", "score")


def find_keyword_hits(
    queries: DataFrame, catalog: DataFrame, k: int = RANKED_HITS
) -> DataFrame:
    """Return the top ``k`` postings per ``query_text`` by best-field BM25 score. Company requires an exact match."""
    remainder = F.concat_ws(
        " ", *(name for name in SEARCH_TEXT_COLUMNS if name not in _OWN_FIELDS)
    )
    documents = catalog.select(
        "id",
        *(terms(name).alias(name) for name in _OWN_FIELDS),
        _exact_match_terms("company").alias("company"),
        terms(remainder).alias("remainder"),
    )
    query_terms = queries.select(
        "query_id",
        F.concat(terms("query_text"), _exact_match_terms("query_text")).alias("terms"),
    )
    return to_search_hits(best_field_bm25(documents, query_terms, SEARCH_FIELDS, k))


def search_by_vector(
    queries: DataFrame,
    catalog: DataFrame,
    k: int = RANKED_HITS,
    filters: Sequence[str] = (),
) -> DataFrame:
    """Return the ``k`` postings nearest to each query's embedding that exactly match its non-empty ``filters``."""
    return to_search_hits(
        nearest(
            select_usable_vectors(queries, "query_id", *filters),
            select_usable_vectors(catalog, "id", *filters),
            k,
            filters,
        )
    )


def union_with_keyword_fallback(
    neural_hits: DataFrame, keyword_hits: DataFrame
) -> DataFrame:
    """Union neural hits with keyword hits for queries that have no neural hit, tagging each row with its ``method``."""
    fallback = keyword_hits.join(neural_hits, "query_id", "left_anti").withColumn(
        "method", F.lit(KEYWORD)
    )
    return neural_hits.withColumn("method", F.lit(NEURAL)).unionByName(fallback)


def search_with_keyword_fallback(
    neural_hits: DataFrame, queries: DataFrame, catalog: DataFrame, k: int
) -> DataFrame:
    """Run keyword search only for queries without ``neural_hits``, then union the results and drop the scores."""
    neural_hits = materialize(neural_hits)
    unmatched_queries = queries.join(neural_hits, "query_id", "left_anti")
    return union_with_keyword_fallback(
        neural_hits, find_keyword_hits(unmatched_queries, catalog, k)
    ).drop("score")


def keyword_search_relevance(
    spark: SparkSession, data_dir: str, k: int = RANKED_HITS
) -> DataFrame:
    """Rank postings for each query by weighted keyword relevance over several fields."""
    return find_keyword_hits(
        *read_inputs(spark, data_dir, "search_queries", "job_catalog"), k
    )


def vector_search_filtered(
    spark: SparkSession, data_dir: str, k: int = VECTOR_HITS
) -> DataFrame:
    """Return the nearest postings for each query vector after applying exact filters."""
    queries, catalog = read_inputs(spark, data_dir, "search_queries", "job_catalog")
    return search_by_vector(queries, catalog, k, EXACT_FILTERS)


def hybrid_search_fallback(
    spark: SparkSession, data_dir: str, k: int = RANKED_HITS
) -> DataFrame:
    """Run vector search for each query, falling back to keyword search when it returns no hits."""
    queries, catalog = read_inputs(spark, data_dir, "search_queries", "job_catalog")
    return search_with_keyword_fallback(
        search_by_vector(queries, catalog, k), queries, catalog, k
    )
